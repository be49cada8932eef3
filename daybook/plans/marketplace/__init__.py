"""Marketplace jobs: stock, orders, payments, reviews, commissions and the audit log."""
