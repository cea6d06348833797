"""End-to-end jobs.  Each public job takes ``(spark, root)``: the session and
the folder holding the warehouse's source tables.  Jobs that write get a
``warehouse`` to write into; by default a fresh scratch warehouse under the
cluster's shared checkpoint folder, seeded from ``root`` and leaving it as is.
"""
