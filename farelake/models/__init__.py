"""Fare, duration, tip and demand models, and the scores derived from them."""
