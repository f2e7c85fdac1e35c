"""starforge: a Spark-native library for building and maintaining a retail sales warehouse.

Raw order lines land in an append-only table, are refined into keyed entity tables and are
published as a star schema (customer, product and date dimensions around a sales fact).
Everything is expressed as DataFrame transformations so that Catalyst plans, prunes and
distributes the work; writes are separate steps that stage new data before replacing old.

Subpackages:
    functions  Column-level helpers (calendar arithmetic, header and name normalization).
    operators  Generic DataFrame operators (copy dedupe, upserts, SCD type 2, surrogate keys,
               point-in-time joins, connected components).
    sources    Table specs, the path-based warehouse, workbook decoding.
    plans      The warehouse builds and the reports over them.
    streaming  Structured Streaming versions of the incremental loads.
"""

__version__ = "0.1.0"
