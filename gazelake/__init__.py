"""gazelake: eye-tracking recordings as distributed Spark jobs.

The library turns the raw lines of eye-tracker CSV exports into per-recording
pupil, fixation and saccade features, attaches questionnaire scores, and ranks,
compares, tunes and evaluates predictive models -- all as DataFrame operators,
Structured Streaming jobs and ``pyspark.ml`` stages.

Subpackages:

* ``sources``   -- reading the landing tables, CSV export folders and questionnaires
* ``functions`` -- column expressions (pupil parsing, cohorts, duration periods)
* ``operators`` -- reusable DataFrame operators (ordered sequences, folds, statistics)
* ``ml``        -- estimators MLlib lacks (Bayesian ridge, extremely randomised trees,
                   stratified chance baseline) and cross-validation helpers
* ``plans``     -- end-to-end batch jobs, each a function of ``(spark, data_dir)``
* ``streaming`` -- incremental jobs over arriving export lines
"""

__version__ = "0.1.0"
