"""Business reports on sales, buyers, logistics and baskets. Totals count each unit and payment once (source grain)."""
