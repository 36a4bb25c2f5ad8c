"""sitepulse: schedule-risk analytics for construction portfolios on Spark.

Feeds (projects, tasks, progress reports, issues, weather, dependencies) are
cleaned into a star schema, scored per project with weighted threshold
models, and summarised into portfolio reports, all as DataFrame functions.
"""
