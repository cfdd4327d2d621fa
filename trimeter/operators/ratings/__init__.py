"""Product ratings, corrected for how strict or lenient each rater is.

Every operator takes a table with ``product_id``, ``user_id`` and ``rating``. Rows with a null id
or a non-finite rating are ignored. Rows are not deduplicated.
"""
