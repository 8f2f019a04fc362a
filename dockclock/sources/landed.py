"""Definitions of the landed ERP tables: keys, partitioning and source topics."""

from dockclock.sources.partitions import by_order_block
from dockclock.sources.store import Table

HEADERS = Table("raw_oeordh", ("brnch", "order_no"), by_order_block("order_no"))
LINES = Table("raw_oeordl", ("lbrnch", "lorder", "lline"), by_order_block("lorder"))
PICKS = Table(
    "raw_wmopckh", ("obr", "ono", "oco", "owhse", "picker"), by_order_block("ono")
)
# The event log's key is not unique; a history reload replaces all rows for a key. The table serves
# no key lookups, so it is left unpartitioned to avoid a shuffle on write.
EVENT_LOG = Table("raw_otslog", ("olbran", "olord"))
FEED_ROUTES = Table("raw_dl_rte", ("rteid",))
FEED_CARRIERS = Table("raw_ship_code", ("carrier_key",))

TOPIC_TABLES = {
    "oeordh": HEADERS,
    "oeordl": LINES,
    "wmopckh": PICKS,
    "otslog": EVENT_LOG,
    "dl_rte": FEED_ROUTES,
    "ship_code": FEED_CARRIERS,
}

# Initial schemas of the tables that have no stored snapshot and are created by their feed.
LOOKUP_COLUMNS = {
    FEED_ROUTES: {
        "rteid": "bigint",
        "branch": "bigint",
        "ship_meth": "string",
        "rte_type": "string",
        "descr": "string",
    },
    FEED_CARRIERS: dict.fromkeys(
        ("carrier_key", "ship_meth", "service", "carrier"), "string"
    ),
}
