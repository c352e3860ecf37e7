"""Column expressions that classify network services by destination port."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well-known ports: HTTP(S); DNS; SMTP and mail submission; SSH, Telnet, SMB, RDP and VNC.
SERVICE_PORTS = {
    "web": (80, 443),
    "dns": (53,),
    "mail": (25, 465, 587),
    "remote": (22, 23, 445, 3389, 5900),
}
FIRST_HIGH_PORT = 1024


def uses(service: str) -> Column:
    return F.col("dst_port").isin(*SERVICE_PORTS[service])


def uses_high_port() -> Column:
    return F.col("dst_port") >= FIRST_HIGH_PORT


def is_udp() -> Column:
    return F.upper("protocol").startswith("UDP")


def service_name() -> Column:
    """Return the matching ``SERVICE_PORTS`` key, else ``high``, ``system`` or ``none`` if null."""
    known_services = (F.when(uses(service), service) for service in SERVICE_PORTS)
    fallback = (
        F.when(uses_high_port(), "high")
        .when(~uses_high_port(), "system")
        .otherwise("none")
    )
    return F.coalesce(*known_services, fallback)
