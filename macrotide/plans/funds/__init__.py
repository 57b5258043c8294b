"""Yearly payouts of savings funds."""
