"""cohortkit: build clinical cohorts from timestamped hospital records with Spark.

The package is organised as
  sources/    checked table loading and curated writes
  functions/  column expressions: zone-free time arithmetic, keyword matching
  operators/  reusable DataFrame operators: concept sets, temporal joins, as-of
  plans/      the Staphylococcus aureus bacteraemia cohort and its reports
  streaming/  incremental versions of the index-event and recovery stages
  jobs        one function per named job, each taking (spark, input_dir)
"""

__version__ = "0.1.0"
