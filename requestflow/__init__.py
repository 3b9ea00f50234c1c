"""requestflow: a Spark pipeline for keyed service requests that change over time.

It reads paged API responses and landed JSON extract files, checks each
batch, keeps the latest version of every request, upserts it into a raw
table and publishes a typed, validated clean table, from which it computes
reporting tables and a ranked daily report.

Packages:

* ``functions`` -- column expressions (parsing, day windows, labels);
* ``operators`` -- DataFrame-to-DataFrame steps (dedup, clean, upsert,
  metrics, quality checks, report, replay);
* ``sources`` -- API pages, the landing folder and published tables;
* ``plans`` -- the jobs composed from them;
* ``streaming`` -- incremental ingestion of landed files;
* ``queries`` -- ready-made queries over a folder of the tables.
"""

__version__ = "0.1.0"
