"""lectern: academic and billing records of a school network, processed on Spark.

The package validates and loads raw records (people, courses, subjects, students,
teachers, enrollments, grades, teaching assignments, tuition contracts,
installments and payments), enforces the admission rules that guard new
contracts and enrollments, and produces the academic, billing and data-quality
reports a school office runs.  Every job is a DataFrame plan; Spark decides the
physical strategy.

Layout:

- ``sources``: declared table specs, readers and writers.
- ``functions``: column expressions shared by the jobs (collation, labels, outcomes).
- ``operators``: reusable relational building blocks (arrival-order uniqueness,
  gap-free ids, connected components, interval overlaps, heavy hitters).
- ``plans``: the jobs themselves, grouped by office area.
- ``streaming``: the same rules applied to records that arrive as a stream.
"""

__version__ = "0.1.0"
