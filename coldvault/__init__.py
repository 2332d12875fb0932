"""coldvault: archive and retain relational data with Spark.

Given a policy per table, coldvault selects rows by time window and tenant,
carries child rows along with their parent orders, upserts them into an
archive store, verifies the copy from stored data and only then removes the
moved rows from the live store.  It also previews and applies cascading
purges at a cutoff, reports row counts across tables and keeps an
append-only run ledger that lets an interrupted run resume.

Everything is expressed with DataFrame operations, so Catalyst prunes
columns, pushes the window and cutoff filters into the Parquet scan and
chooses the join strategy.
"""

from coldvault.policy import ArchiveSpec, Catalog, TablePolicy

__all__ = ["ArchiveSpec", "Catalog", "TablePolicy"]
__version__ = "0.1.0"
