"""Operations for preparing language-model training data.

One module per operator; :mod:`cohortkit.llm.jobs` applies each to the tables
``documents``, ``pages`` and ``embeddings``.  Nothing else in the package imports
this subpackage.
"""
