"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator and the job that runs it over a folder of tables:
``licenses``, ``ngram_join``, ``toxicity``, ``warc``, ``spots``, ``quality``, ``passages``,
``line_dedup``, ``packing``, ``mixing``, ``chat``, ``token_links`` and ``source_audit``. ``words`` reads words out of Arrow text batches with
numpy, ``graph`` finds connected components, ``scratch`` cuts lineage in the shared folder.
"""
