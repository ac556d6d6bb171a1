"""The six Gold layer sales marts and the denormalized view of the fact table."""
