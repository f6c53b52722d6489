"""Column expressions: exact JSON text, money, shop-zone time and keyword splitting."""
