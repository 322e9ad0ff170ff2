"""Listing analytics for the sale and rent markets of a city, built on Spark."""

from flatlens.markets import MARKETS, RENT, SALE, Market

__all__ = ["MARKETS", "RENT", "SALE", "Market"]
__version__ = "0.1.0"
