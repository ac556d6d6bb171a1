"""Customer, product, currency and fulfilment analyses not covered by the marts."""
