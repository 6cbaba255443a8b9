"""Spark analytics for a driving-lesson marketplace.

The package turns raw warehouse exports (lessons, bookings, instructors,
meeting points) and geography files (department bounding boxes, logged
reverse-geocoder replies, a stored point-to-department lookup) into the
reports the business asks for: when the busiest instructors reached their
n-th lesson, and how many booked lessons each French department saw for
chosen partnership types and time ranges.

Layout:

* ``sources``   -- reading the dataset, CSV sources and sinks, stored results.
* ``functions`` -- column expressions (liveness, box tests, reply parsing,
  request validation).
* ``operators`` -- DataFrame to DataFrame building blocks (joins, ranking,
  box labelling, geocoding, approximate counts, nearest neighbours).
* ``plans``     -- complete jobs taking ``(spark, dataset_root)``.
* ``streaming`` -- Structured Streaming versions of the reports.
"""

__all__ = ["session"]
