"""Bargain alerts and price analytics for marketplace listing feeds, on Spark."""

from bargain_radar.rules import DEFAULT_RULES, Currency, Rules, SlidingWindow

__all__ = ["DEFAULT_RULES", "Currency", "Rules", "SlidingWindow"]
