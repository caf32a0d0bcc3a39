"""Datasets and reports, implemented as DataFrame transformations.

Common parameters:

``raw``      the landing table, one row per loaded line
``records``  the flattened log from :func:`votetrail.plans.datasets.log_records`. Most plans scan
             it more than once, so materialize it to avoid reparsing the JSON.
``dataset``  one row per vote id, from :func:`votetrail.plans.datasets.build_vote_dataset`
"""
