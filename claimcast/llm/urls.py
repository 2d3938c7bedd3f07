"""URL filtering: host and path rules first, then a weighted vocabulary matched with Aho-Corasick."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_extract,
    size,
    when,
)

from claimcast.llm.frames import lower_ascii, pack_row, unpack_row
from claimcast.session import ship_package

# Any one of these terms is enough to flag an adult, gambling, drug or piracy URL.
STRICT_TERMS = (
    "camgirl",
    "casino",
    "cialis",
    "hentai",
    "keygen",
    "phentermine",
    "porn",
    "porno",
    "pornography",
    "sexcam",
    "sportsbook",
    "viagra",
    "warez",
    "xxx",
)

# Terms that are harmless alone, mapped to the weight each contributes towards the blocking threshold.
SOFT_TERMS = {
    "ads": 0.5,
    "adult": 0.7,
    "bet": 0.6,
    "bets": 0.7,
    "betting": 0.7,
    "bonus": 0.5,
    "buy": 0.3,
    "cash": 0.4,
    "cheap": 0.5,
    "click": 0.3,
    "crack": 0.6,
    "dating": 0.5,
    "download": 0.2,
    "escort": 0.8,
    "free": 0.3,
    "girls": 0.4,
    "hot": 0.3,
    "jackpot": 0.7,
    "loans": 0.5,
    "lottery": 0.6,
    "nude": 0.8,
    "payday": 0.7,
    "pharmacy": 0.5,
    "pills": 0.7,
    "poker": 0.7,
    "prize": 0.4,
    "replica": 0.6,
    "sex": 0.7,
    "slots": 0.6,
    "spam": 0.7,
    "torrent": 0.6,
    "track": 0.5,
    "win": 0.4,
}

_HITS_TYPE = pa.struct(
    [
        ("strict_hits", pa.int32()),
        ("soft_terms", pa.list_(pa.string())),
        ("soft_weight", pa.float64()),
    ]
)


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host and its subdomains for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is allow or block, not {self.verdict!r}.")


@dataclass(frozen=True)
class Vocabulary:
    """Blocks on one ``strict`` term, or on ``min_soft_terms`` distinct ``soft`` terms reaching ``min_soft_weight``.

    Terms are matched case-insensitively against the whole percent-decoded URL. A match counts only if it has
    no adjacent letter on either side, so ``essex`` and ``alphabet`` do not match but ``casino777`` does.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 1.0

    def hits(self, url: Column) -> Column:
        """Return a struct of the ``strict_hits`` count, the sorted ``soft_terms`` and their total ``soft_weight``."""

        @arrow_udf("strict_hits int, soft_terms array<string>, soft_weight double")
        def term_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            automaton = ahocorasick.Automaton()
            for term, weight in (dict(self.soft) | dict.fromkeys(self.strict)).items():
                automaton.add_word(term.lower(), (term.lower(), weight))
            automaton.make_automaton()
            for urls in batches:
                yield pa.array(
                    [_count_hits(automaton, url or "") for url in urls.to_pylist()],
                    _HITS_TYPE,
                )

        return term_hits(make_valid_utf8(url))

    def blocks(self, hits: Column) -> Column:
        """Return whether ``hits`` meets the criteria for blocking a URL."""
        has_enough_terms = size(hits["soft_terms"]) >= self.min_soft_terms
        return (hits["strict_hits"] > 0) | (
            has_enough_terms & (hits["soft_weight"] >= self.min_soft_weight)
        )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and the next ``/``, ``?`` or ``#``; empty if absent."""
    return lower_ascii(coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit("")))


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty for a null URL or one without ``://``."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule] = (), vocabulary: Vocabulary = Vocabulary()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the vocabulary's hits to rows with a ``url``.

    The longest matching rule applies, and block rules win ties. If no rule matches, ``rule`` is null and the
    vocabulary determines the verdict. A null or empty URL is allowed. Rows are classified independently,
    without a shuffle. Other columns pass through unless an output column has the same name.
    """
    ship_package(pages.sparkSession)
    url = col("url")
    host = col("host")
    path = col("path")
    hits = col("hits")
    parsed_df = pack_row(
        pages, host=extract_host(url), path=extract_path(url), hits=vocabulary.hits(url)
    )

    def apply_rule(rule: Rule) -> Column:
        is_match = concat(lit("."), host).endswith(
            f".{rule.host.lower()}"
        ) & path.startswith(rule.path)
        return when(is_match, array(lit(rule.host + rule.path), lit(rule.verdict)))

    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), rule.verdict == "block"),
        reverse=True,
    )
    fallback_decision = array(
        lit(None), when(vocabulary.blocks(hits), "block").otherwise("allow")
    )
    classified_df = parsed_df.withColumn(
        "decision", coalesce(*map(apply_rule, sorted_rules), fallback_decision)
    )
    return unpack_row(
        classified_df,
        host=host,
        path=path,
        rule=col("decision")[0],
        verdict=col("decision")[1],
        **{name: hits[name] for name in _HITS_TYPE.names},
    )


def _count_hits(
    automaton: ahocorasick.Automaton, url: str
) -> tuple[int, list[str], float]:
    text = f" {unquote(url).lower()} "
    strict_hits, soft_weights = 0, {}
    for end_index, (term, weight) in automaton.iter(text) if len(automaton) else ():
        if text[end_index - len(term)].isalpha() or text[end_index + 1].isalpha():
            continue
        if weight is None:
            strict_hits += 1
        else:
            soft_weights[term] = weight
    return strict_hits, sorted(soft_weights), round(sum(soft_weights.values()), 9)
