"""Price downloads, the price list and its offers."""
