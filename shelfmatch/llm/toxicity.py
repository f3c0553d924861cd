"""Toxicity scoring with a weighted lexicon, matching misspellings and down-weighting quotations."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exp,
    explode,
    explode_outer,
    inline,
    lit,
    log,
    max_by,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfmatch.llm.corpus import sample_labelled_documents, text_or_empty
from shelfmatch.llm.lexicon import Term, distinct_words, find_terms
from shelfmatch.sources.workspace import materialize, materialize_with_metrics

# Reported-speech and second-person cue words in English, German, French and Spanish.
_REPORTED_SPEECH_PATTERN = (
    "said|says|wrote|quoted|called|calling|word|words|term|slur|insult|"
    "sagte|schrieb|nannte|wort|begriff|dit|écrit|traité|mot|terme|dijo|escribió|llamó|palabra"
)
_SECOND_PERSON_PATTERN = (
    "you|your|yourself|dich|dir|dein|deine|bist|tu|toi|vous|tú|eres|usted"
)

# An opening quotation mark has no letter before it, and a closing mark has none after it.
_OPENING_QUOTE_PATTERN = r"""(?<![\p{L}\p{N}])(?:["'“„‘](?!\s)|«)[^"“”«»\n]*\z"""
_CLOSING_QUOTE_PATTERN = r"""^[^"“„«\n]*?(?:(?<!\s)["'”“’]|»)(?![\p{L}\p{N}])"""

# Weight multipliers for hits inside a quotation and hits just after a reported-speech cue.
_QUOTED, _REPORTED = 0.15, 0.25

# Prior odds that a word is abusive.
_ABUSIVE_WORD_ODDS = 1 / 2000

# Prior weight of a misspelling, as a fraction of its term's weight.
_MISSPELLING_PRIOR = 0.6

# Expected number of misspellings per toxic text that spells the term correctly.
_MISSPELLING_RATE = 0.02


def score_toxicity(docs: DataFrame, lexicon: Iterable[Term]) -> DataFrame:
    """Return each document's ``doc_id``, ``score`` from 0 to 1, and ``hits``, without a shuffle.

    A term's weight is the probability that it makes a text toxic. A hit's ``strength`` is that
    weight, reduced if the context window shows it is quoted or reported rather than addressed to
    someone. The score is the probability that at least one hit is abusive; duplicate hits count
    once. Texts without hits, including null and empty texts, score 0. A weight of 0 marks a term
    as benign, which prevents it from being matched as a misspelling.
    """
    hits = F.filter(find_terms(text_or_empty(), lexicon), lambda hit: hit.weight > 0)

    def add_strength(hit: Column) -> Column:
        strength = hit.weight * _context_factor(hit.before, hit.after)
        return hit.withField("strength", strength).dropFields(
            "weight", "before", "after"
        )

    deduped = array_distinct(
        transform("hits", lambda hit: struct(hit.term, hit.strength))
    )
    clean_prob = aggregate(deduped, lit(1.0), lambda acc, hit: acc * (1 - hit.strength))
    return docs.select("doc_id", transform(hits, add_strength).alias("hits")).select(
        "doc_id", (1 - clean_prob).alias("score"), "hits"
    )


def _context_factor(before: Column, after: Column) -> Column:
    def follows(cues: str) -> Column:
        """Check whether a cue is among the previous four words of the same sentence."""
        word = r"[\p{L}\p{N}]++"
        gap = r"[^\p{L}\p{N}.!?\n]++"
        return before.rlike(
            rf"(?<![\p{{L}}\p{{N}}])(?:{cues}){gap}(?:{word}{gap}){{0,3}}\z"
        )

    quoted = before.rlike(_OPENING_QUOTE_PATTERN) & after.rlike(_CLOSING_QUOTE_PATTERN)
    reported = follows(_REPORTED_SPEECH_PATTERN) & (
        quoted | ~follows(_SECOND_PERSON_PATTERN)
    )
    return when(quoted, _QUOTED).otherwise(1.0) * when(reported, _REPORTED).otherwise(
        1.0
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    max_terms: int = 20_000,
    min_weight: float = 0.15,
) -> list[Term]:
    """Learn terms and weights from the ``toxic`` labels of at most ``max_rows`` documents.

    A word's weight is the toxic fraction of the texts containing it, times the probability that
    the association is not due to chance. The top ``max_terms`` words weighing at least
    ``min_weight`` are kept, except those that only co-occur with one higher-weighted word, such as
    the other words of a widely copied insult. Up to ``max_terms`` benign words spelled similarly
    to a term are added with weight 0. Duplicate texts count once. The lexicon is empty unless
    there are both toxic and clean documents.
    """
    sample = sample_labelled_documents(docs, labels, "toxic", max_rows)
    texts, metrics = materialize_with_metrics(
        sample.select("text", (col("label") == 1).alias("toxic")).distinct(),
        rows=count("*"),
        toxic=count(when(col("toxic"), 1)),
    )
    if metrics.toxic in (0, metrics.rows):
        return []
    base_rate = metrics.toxic / metrics.rows
    words = texts.select(
        explode_outer(distinct_words(texts.text)).alias("word"), "toxic"
    )
    word_weights = _compute_word_weights(words, base_rate, min_weight)
    top_words = word_weights.orderBy(desc("weight"), "word").limit(max_terms).collect()
    terms = [Term(word, weight) for word, weight in top_words if word]
    terms = _drop_confounded_terms(texts, terms, base_rate, min_weight)
    return _reweight_in_isolation(texts, terms, max_terms)


def _compute_word_weights(
    words: DataFrame, base_rate: float, min_weight: float
) -> DataFrame:
    """Compute weights from per-text ``word``/``toxic`` rows, dropping any below ``min_weight``."""
    toxic, clean = col("toxic"), col("clean")
    toxic_rate = toxic / (toxic + clean)
    log_likelihood_ratio = toxic * log(toxic_rate / base_rate) + coalesce(
        clean * log((1 - toxic_rate) / (1 - base_rate)), lit(0.0)
    )
    posterior = 1 / (1 + exp(-log_likelihood_ratio) / _ABUSIVE_WORD_ODDS)
    return (
        words.groupBy("word")
        .agg(count_if(toxic).alias("toxic"), count_if(~toxic).alias("clean"))
        .filter(toxic_rate >= (1 + base_rate) / 2)
        .select("word", (posterior * toxic / (toxic + clean + 1)).alias("weight"))
        .filter(col("weight") >= min_weight)
    )


def _drop_confounded_terms(
    texts: DataFrame, terms: list[Term], base_rate: float, min_weight: float
) -> list[Term]:
    """Drop terms that co-occur with a higher-weighted term, unless they are independently toxic.

    A dominant term and its dependent terms form a *cluster*, such as the words of a widely copied
    text. Each dependent term is reweighted using the texts that contain at most half of its
    cluster. This excludes all near-duplicates, including those with the dominant term removed.
    """
    dominant_by_term = _find_dominant_terms(texts, terms)
    if not dominant_by_term:
        return terms
    n_dependents = Counter(dominant_by_term.values())
    members = [*dominant_by_term.items(), *zip(n_dependents, n_dependents)]
    clusters = texts.sparkSession.createDataFrame(
        [(word, dominant, n_dependents[dominant] + 1) for word, dominant in members],
        "word string, leader string, members long",
    )
    lexicon = [
        term
        for term in terms
        if term.term in dominant_by_term or term.term in n_dependents
    ]
    hits = array_distinct(find_terms(texts.text, lexicon, context_chars=0).term)
    evidence = (
        texts.select(
            xxhash64("text").alias("id"), "toxic", explode_outer(hits).alias("word")
        )
        .join(broadcast(clusters), "word")
        .groupBy("id", "toxic", "leader", "members")
        .agg(collect_list("word").alias("words"))
        .filter(2 * size("words") <= col("members"))
        .select("toxic", "leader", explode("words").alias("word"))
        .filter(col("word") != col("leader"))
    )
    confirmed = {
        row.word
        for row in _compute_word_weights(evidence, base_rate, min_weight).collect()
    }
    return [
        term
        for term in terms
        if term.term not in dominant_by_term or term.term in confirmed
    ]


def _find_dominant_terms(texts: DataFrame, terms: list[Term]) -> dict[str, str]:
    """Map each term to the other term, if any, that is top-weighted in 90%+ of its toxic texts."""
    hits = find_terms(texts.text, terms, context_chars=0)
    top_term = array_max(
        transform("hits", lambda hit: struct(hit.weight, hit.term))
    ).term
    cooccurrence_count = when(col("term") != col("heaviest"), col("count"))
    cooccurrence_rates = (
        texts.filter("toxic")
        .select(hits.alias("hits"))
        .select(top_term.alias("heaviest"), array_distinct("hits.term").alias("terms"))
        .select("heaviest", explode_outer("terms").alias("term"))
        .groupBy("term", "heaviest")
        .count()
        .groupBy("term")
        .agg(
            max_by("heaviest", cooccurrence_count).alias("leader"),
            (F.max(cooccurrence_count) / F.sum("count")).alias("share"),
        )
    )
    return {
        row.term: row.leader
        for row in cooccurrence_rates.filter("share >= 0.9").collect()
    }


def _max_edits_for(word: str) -> int:
    return 0 if len(word) < 4 else 1 if len(word) < 9 else 2


def _reweight_in_isolation(
    texts: DataFrame, terms: list[Term], max_words: int
) -> list[Term]:
    """Re-estimate term and misspelling weights from texts with no other exact term match.

    Only these texts show a term's independent effect; its prior weight counts as one such text. A
    fuzzy match found mostly in clean texts is benign. The rarer it is, the more it lowers the
    term's misspelling weight, since it suggests other benign words that were not observed. This is
    offset by the expected number of misspellings, which is higher for common terms than rare ones.
    Every term keeps its ``max_edits``, however low its misspelling weight.
    """
    terms = [term._replace(max_edits=_max_edits_for(term.term)) for term in terms]
    spellings = materialize(_count_isolated_spellings(texts, terms))
    is_exact = col("word") == col("term")
    total = col("total")
    mostly_clean = spellings.filter(~is_exact & (2 * col("toxic") < total))
    benign_words = mostly_clean.orderBy(total.desc(), "word").limit(max_words)
    evidence = spellings.join(
        benign_words.select("word"), "word", "left_anti"
    ).unionByName(
        benign_words.withColumns(
            {"toxic": lit(0), "total": (1 / total).cast("decimal(9,6)")}
        )
    )
    term_stats = (
        evidence.groupBy("term", is_exact).sum("toxic", "total", "uses").collect()
    )
    observed = {
        (term, exact): (toxic, float(n)) for term, exact, toxic, n, _ in term_stats
    }
    uses = {term: n for term, exact, _, _, n in term_stats if exact}

    def reweight(
        term: Term, exact: bool, prior: float, pseudocount: float = 1
    ) -> float:
        toxic_count, total_count = observed.get((term.term, exact), (0, 0))
        return (toxic_count + prior * pseudocount) / (total_count + pseudocount)

    reweighted = []
    for term in terms:
        weight, prior = (
            reweight(term, True, term.weight),
            _MISSPELLING_PRIOR * term.weight,
        )
        typo_weight = min(
            reweight(term, False, prior, _MISSPELLING_RATE * uses[term.term]), weight
        )
        reweighted.append(Term(term.term, weight, term.max_edits, typo_weight))
    return [*reweighted, *(Term(row.word, 0.0) for row in benign_words.collect())]


def _count_isolated_spellings(texts: DataFrame, terms: list[Term]) -> DataFrame:
    """Count the texts in which each ``word`` matches a ``term`` and no other term matches exactly.

    A fuzzy match in a clean text always counts. ``uses`` counts all toxic texts with the word.
    """
    exact_hits = F.filter("hits", lambda hit: hit.edits == 0)
    spellings = array_distinct(
        transform("hits", lambda hit: struct(hit.term, hit.word))
    )
    toxic = col("toxic")
    exact_terms = col("exact_terms")
    is_exact = col("word") == col("term")
    should_count = when(is_exact, exact_terms == 1).otherwise(
        (exact_terms == 0) | ~toxic
    )
    return (
        texts.select(
            toxic, find_terms(texts.text, terms, context_chars=0).alias("hits")
        )
        .withColumn("exact_terms", size(array_distinct(exact_hits.term)))
        .select(toxic, exact_terms, inline(spellings))
        .groupBy("term", "word")
        .agg(
            count_if(should_count & toxic).alias("toxic"),
            count_if(should_count).alias("total"),
            count_if(toxic).alias("uses"),
        )
    )
