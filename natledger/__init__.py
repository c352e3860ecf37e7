"""Ingest, store and analyse NAT logs from Wi-Fi hotspot routers with Apache Spark."""

__version__ = "0.3.0"
