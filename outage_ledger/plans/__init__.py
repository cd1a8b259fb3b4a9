"""End-user jobs: each composes operators into one query or one stored result.

Functions named after a job take ``(spark, source_dir)`` and run it with the
contracted defaults; the parameterised building blocks sit beside them.
"""
