"""Incremental shop ETL and sales analytics on Spark.

Three JSON feeds (users, products, carts) arrive as paged envelopes in full
snapshots.  The library unwraps and cleans them, loads them into typed tables
with a high-water mark per entity, keeps a run log, and rebuilds per-user,
per-category and per-cart-line reports, as batch jobs or with Structured
Streaming.
"""

from tidewater.specs import CARTS, ENTITIES, PRODUCTS, USERS, EntitySpec

__all__ = ["CARTS", "ENTITIES", "PRODUCTS", "USERS", "EntitySpec"]
