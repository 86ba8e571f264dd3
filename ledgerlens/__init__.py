"""ledgerlens: anti-money-laundering screening of payment ledgers on Spark.

The library loads a payment ledger into Spark tables, keeps the two payment
types that carry laundering risk, runs four detection rules (structuring,
velocity spikes, dormant-account activity and rapid two-hop movement), combines
their findings into one alerts table and serves KPIs, an alert explorer and
ledger profiling on top.  Every step is a DataFrame transformation, so the
same code runs on a laptop and on a cluster.

Subpackages:

* ``functions`` - column expressions and small distributed helpers
  (money text, rule labels, histograms, exact quantiles, field parsing).
* ``sources`` - ledger, alert CSV and landing-area readers and writers.
* ``operators`` - the detection rules, KPIs, explorer, profiling and
  data-quality queries.
* ``plans`` - end-to-end batch jobs (ingest, alert run, screening run).
* ``streaming`` - Structured Streaming versions of ingest and the rules.
"""

__version__ = "0.1.0"
