"""DataFrame-to-DataFrame transformations.

They share a few column naming conventions: corpus rows have ``line``; count tables have ``phrase``
(or ``word``) and ``cnt``; models have ``prefix``, ``word`` and ``probability``; requests have
``request_id`` and ``term``.
"""
