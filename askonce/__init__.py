"""Enrich tables and streams from an expensive lookup service, with one request per uncached key."""

from askonce.operators.enrich import Enrichment, enrich
from askonce.operators.lookup import lookup
from askonce.service.client import Client, Service, ServiceError, ServiceOverloaded
from askonce.sources.cache_store import CacheStore
from askonce.sources.journal import Journal

__all__ = [
    "CacheStore",
    "Client",
    "Enrichment",
    "Journal",
    "Service",
    "ServiceError",
    "ServiceOverloaded",
    "enrich",
    "lookup",
]
