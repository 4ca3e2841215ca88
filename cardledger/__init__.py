"""cardledger: a Spark-native daily load of a trading-card catalog.

The catalog is exported in full once a day as CSV inside gzip tarballs.
cardledger lands those records by date, cleans and types them, publishes
them as a date-partitioned catalog table, copies an id-capped subset to a
relational serving table, and answers the serving layer's lookups, searches
and paginated listings. Every step is a DataFrame operator that composes
with ``DataFrame.transform``.
"""

from cardledger.spec import CARD_SPEC, DatasetSpec

__all__ = ["CARD_SPEC", "DatasetSpec"]
