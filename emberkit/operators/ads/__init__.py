"""Budgeted allocation of search queries to advertisers."""
