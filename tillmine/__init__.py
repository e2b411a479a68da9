"""Retail data mining on Spark: baskets, segments, return models, trees and review factors."""

__version__ = "0.1.0"
