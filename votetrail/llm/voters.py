"""Cheap, noisy labelling functions (voters) for toxicity, weighted by the label model."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from votetrail.llm.lexicons import TokenizedTexts, max_hits_per_passage

# Common abusive word stems by category. A trailing space requires a whole-word match.
SEED_LEXICONS = {
    "insults": ("cretin", "dumb ", "idiot", "imbecil", "moron", "stupid"),
    "contempt": ("clown", "loser", "pathetic", "useless", "worthless"),
    "disgust": ("disgusting", "filth", "scum", "trash ", "vermin"),
    "profanity": ("asshole", "bastard", "bitch", "fuck", "shit"),
    "other_languages": (
        "abruti",
        "arschloch",
        "connard",
        "dummkopf",
        "estúpid",
        "gilipollas",
    ),
}

# Regexes for phrasing associated with abuse, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such |nothing but |just )an? ",
    "threat": r"(?i)\b(?:(?:kill|hurt|destroy) (?:you|yourself)|go die|shut up|hate you)\b",
    "masked_swearing": r"(?i)\b[fsb][*#@]{2,4}[a-z]",
    "shouting": r"[A-Z]{3}!* [A-Z]{3,}!* [A-Z]{3,}!",
}

N_MINED_LEXICONS = 6

VOTER_NAMES = (
    *SEED_LEXICONS,
    *PATTERNS,
    *(f"mined_{index}" for index in range(N_MINED_LEXICONS)),
    "repeated_abuse",
    "dense_abuse",
)


@dataclass(frozen=True)
class Voters:
    """The labelling functions listed in ``VOTER_NAMES``.

    Words that start with a ``mined`` stem are hash-bucketed into several lexicons, so that a text
    with different abusive words gets several votes in any language.
    """

    mined: tuple[str, ...] = ()

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a bitmask per text in which bit j is set if voter j flags the text as toxic."""
        words = TokenizedTexts(texts)
        votes = np.zeros((len(texts), len(VOTER_NAMES)), bool)

        stem_to_lexicon = np.repeat(
            range(len(SEED_LEXICONS)), [len(s) for s in SEED_LEXICONS.values()]
        )
        seed_hits = words.find(get_seed_stems())
        votes[seed_hits.rows, stem_to_lexicon[seed_hits.stems]] = True

        for name, pattern in PATTERNS.items():
            votes[:, VOTER_NAMES.index(name)] = pc.match_substring_regex(texts, pattern)

        mined_hits = words.find(self.mined)
        matched_words = (
            words.distinct.take(mined_hits.words).cast(pa.binary()).to_pylist()
        )
        buckets = (
            np.fromiter(map(zlib.crc32, matched_words), np.int64) % N_MINED_LEXICONS
        )
        votes[mined_hits.rows, VOTER_NAMES.index("mined_0") + buckets] = True

        for hits in (seed_hits, mined_hits):
            rows, max_hits = max_hits_per_passage(hits.rows, hits.places)
            votes[rows[max_hits >= 2], VOTER_NAMES.index("repeated_abuse")] = True
            votes[rows[max_hits >= 3], VOTER_NAMES.index("dense_abuse")] = True
        return votes @ (1 << np.arange(len(VOTER_NAMES)))


def get_seed_stems() -> list[str]:
    """Return the stems of all seed lexicons as a flat list."""
    return [stem for stems in SEED_LEXICONS.values() for stem in stems]
