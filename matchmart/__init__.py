"""matchmart: a fantasy-football league feed turned into a star schema on Spark.

The package captures daily JSON snapshots of the league's API, validates
them, stages them into date-partitioned tables, and builds player, team,
gameweek and fixture dimensions plus a player-by-fixture fact table from
the newest snapshot.  Every step is a DataFrame function, so the same code
runs on a laptop and on a large cluster.

Layout:

* ``functions``  column expressions (JSON, headers, capture dates, paths)
* ``operators``  generic DataFrame operators (snapshots, unnesting, pivots,
  ranking, change detection, sketches, graph components)
* ``sources``    staging sinks and scans, the raw landing table, fetching
* ``plans``      the jobs users run: staging, mart, reports, monitors, models
* ``streaming``  incremental staging and streaming monitors
"""

__version__ = "0.1.0"
