"""SentencePiece encoding and decoding, with token ids that match the sentencepiece package.

``vocabulary`` loads a model file into sorted keys and scores, ``viterbi`` uses them to segment
words in batches, and ``coding`` applies both to DataFrames.
"""
