"""climaframe: climate and sensor time series on Spark.

The package reads awkward landed files (commented trend text, framed wide
CSV exports, station workbooks, a keyed JSON catalog), reshapes them into
long staged tables, loads them into a validated warehouse of locations,
sensors and readings, and answers questions across every series at once.

Everything is a ``DataFrame -> DataFrame`` function built on the DataFrame
API, so one call handles every country and station and the work is planned
by Catalyst and spread over the cluster.
"""

from climaframe.session import build_session, scratch_dir
from climaframe.tables import TableSet

__all__ = ["build_session", "scratch_dir", "TableSet"]
