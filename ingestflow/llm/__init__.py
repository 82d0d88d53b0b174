"""Operators for preparing text, page and embedding corpora as training data.

Each module holds one operator as plain functions from DataFrames to
DataFrames, and a function of ``(spark, root)`` that applies it to the whole
table it is meant for.

* ``sentencepiece_codec``  offset-preserving SentencePiece encoding and decoding
* ``graph_search``         nearest neighbours by pruned graphs, one per shard
* ``line_spread``          removal of lines that many sites share
* ``near_duplicates``      near-duplicate documents by SuperMinHash banding
* ``balanced_shards``      byte-balanced shards by number differencing
* ``source_mixing``        mixing sources to target weights
* ``quality_scores``       quality scores from compressed sizes
* ``url_rules``            allow and block rules for URLs
* ``vector_duplicates``    near-duplicate embeddings by rotated binary codes
* ``page_text``            main text of web pages by wrapper induction
* ``vector_whitening``     principal components of embeddings, scaled to variance 1
* ``token_alignment``      how two tokenizers divide the same texts, with corpus-wide pair counts
* ``window_packing``       documents packed into training windows without padding
"""
