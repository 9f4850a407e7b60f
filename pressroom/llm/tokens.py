"""Token counts under a unigram model, computed once for each prefix that words share.

The distinct pre-tokens of a batch are inserted in a trie.  The best score of a prefix depends on its
own characters only, so each trie node is scored once however many words pass through it, and
the counts at the nodes where words end are kept for the rest of the partition.
"""

import math
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Begins every pre-token, as in the pieces of the vocabulary.
WORD_START = "▁"
#: Score of a byte of a character that no piece covers.
BYTE_SCORE = -30.0
#: Words whose counts a task remembers at once.  Forgotten words are counted again.
REMEMBERED = 500_000


def piece_scores(model_path: str) -> dict[str, float]:
    """The pieces of a SentencePiece model with unigram log-probabilities.

    Models trained by merging hold ranks, not probabilities, so these follow Zipf's law over the
    rank of each piece.  Control, unknown and byte pieces are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ids.sort(key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / (r + 1) for r in range(len(ids))))
    return {model.id_to_piece(i): -math.log(r + 1) - total for r, i in enumerate(ids)}


def piece_ends(scores: Mapping[str, float]) -> dict[str, float | None]:
    """Every ending of a piece, with the score of those that are pieces themselves."""
    ends = {piece[k:]: None for piece in scores for k in range(len(piece))}
    ends.update(scores)
    return ends


def count_words(words, ends: Mapping[str, float | None]) -> dict[str, int]:
    """Number of tokens in the best segmentation of each distinct word.

    A trie node is a number, reached from its parent by a character, with a best score and its tokens.
    A new node takes the best over all pieces that end there, each on top of the node where the piece
    begins; ``ends`` tells when no longer piece can end there.  A character can also stand as its
    UTF-8 bytes.  Of equal scores the one with fewer tokens counts.
    """
    counts, child, best, tokens = {}, {}, [0.0], [0]
    for word in words:
        path, node = [0], 0
        for end, char in enumerate(word, 1):
            key = node << 21 | ord(char)
            below = child.get(key)
            if below is None:
                size = 1 if char < "\x80" else len(char.encode("utf-8", "replace"))
                top, used = best[node] + size * BYTE_SCORE, tokens[node] + size
                for start in range(end - 1, -1, -1):
                    score = ends.get(word[start:end], 0)
                    if score is None:
                        continue
                    if not score:
                        break
                    score += best[path[start]]
                    if score > top or score == top and tokens[path[start]] + 1 < used:
                        top, used = score, tokens[path[start]] + 1
                below = child[key] = len(best)
                best.append(top)
                tokens.append(used)
            path.append(below)
            node = below
        counts[word] = tokens[node]
    return counts


def _counter(scores: Mapping[str, float]):
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ends = piece_ends(scores)
        known: dict[str, int] = {}
        for texts in batches:
            rows = []
            for text in texts:
                words = (text or "").split()
                new = {w for w in words if w not in known}
                if new:
                    if len(known) > REMEMBERED:
                        known, new = {}, set(words)
                    found = count_words([WORD_START + w for w in new], ends)
                    known.update((w[1:], n) for w, n in found.items())
                rows.append((len(words), sum(map(known.__getitem__, words))))
            yield pd.DataFrame(rows, columns=["n_words", "n_tokens"])

    return run


def token_counts(docs: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """(doc_id, n_words, n_tokens) for every row of ``docs`` (doc_id, text).

    Pre-tokens are runs without white space.  Null and blank texts have 0 of both.  ``scores`` is
    the vocabulary, which every task gets.
    """

    count = F.pandas_udf(_counter(scores), "n_words long, n_tokens long")
    return docs.select("doc_id", count("text").alias("n")).select("doc_id", "n.n_words", "n.n_tokens")
