"""Retail warehouse analytics on Spark: customers, baskets, trends, demand and stock."""

from tillsight.session import build_session
from tillsight.sources.database import Database
from tillsight.sources.star import Star, open_star
from tillsight.sources.warehouse import Warehouse

__all__ = ["Database", "Star", "Warehouse", "build_session", "open_star"]
