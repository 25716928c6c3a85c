"""End-to-end jobs: each reads the source tables from a folder and returns its result.

Every job takes ``(spark, source_dir)`` plus keyword parameters with the
defaults of the standard workload period. Jobs that persist tables write them
under ``pathcast.session.output_root`` and return what they wrote, read back.
"""

# The standard workload period of the job log and path reads.
SPAN = ("20260301", "20260429")
# The forecaster's training period, the window of recent days and the verify day.
TRAIN_PERIOD = ("20260301", "20260426")
RECENT_PERIOD = ("20260401", "20260426")
VERIFY_DAY = "20260427"
