"""The semantic model over the star schema, and the sales report built on it."""
