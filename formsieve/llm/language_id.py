"""Language identification by Bayesian fusion of evidence from the text, its markup and its URL.

    P(language | all)  ~  P(text | language) * P(declared | language) * P(language | host)

The last two factors are estimated from the corpus itself, using each text's text-only posterior as a soft vote.
The host prior is smoothed hierarchically: votes from the host's other texts are smoothed towards the other hosts
in its domain, then the other domains under its TLD, then a mix of the TLD's dominant language and the corpus-wide
distribution. As a result, the text likelihood dominates for long texts and the host prior for short ones.

Votes are stored as one row per (text, language), so nothing is quadratic in the number of languages, and they are
never collected to the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formsieve.functions.labels import recode
from formsieve.llm.batches import (
    derive_columns,
    to_batch_function,
    limit_arrow_batch_size,
)
from formsieve.llm.columns import document_key, extract_host, pack_rows
from formsieve.llm.language_model import LanguageBlock, LanguageModel, language_code
from formsieve.sources.scratch import stash

# Country-code TLDs that have a single dominant language.
COUNTRY_TLDS_BY_LANGUAGE = {
    "ar": "ae eg sa",
    "cs": "cz",
    "da": "dk",
    "de": "at de",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fi": "fi",
    "fr": "fr",
    "hu": "hu",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "no": "no",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn tw",
}

# Prior reliability of a TLD and of a declared language, before any corpus evidence is applied.
_SUFFIX_TRUST, _DECLARATION_TRUST = 0.7, 0.9

# Minimum probability per language, so that neither the declared language nor the host can rule one out.
PROBABILITY_FLOOR = 1e-3

# With that floor, the two factors shift the odds by at most 1e6, so a language whose log-likelihood is this far below
# the best score stays below double precision and can be pruned.
_PRUNING_MARGIN = 52

_CANDIDATES_TYPE = "array<struct<language: string, score: double>>"

_DOMAIN_PATTERN = r"([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))$"
_DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^>]*?[\s:]lang\s*=\s*["']?([\w-]+)""",
    r"""(?i)<meta\b(?=[^>]*?content-language)[^>]*?\scontent\s*=\s*["']?([\w-]+)""",
)


def extract_declared_language(html_col: str) -> Column:
    """Extract the language declared in the ``html`` tag, falling back to the ``content-language`` meta tag."""
    return F.coalesce(
        *(
            F.nullif(F.regexp_extract(html_col, pattern, 1), F.lit(""))
            for pattern in _DECLARED_LANGUAGE_PATTERNS
        )
    )


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    keep: Sequence[Column | str],
    min_confidence: float = 0.5,
    prior_strength: float = 5.0,
) -> DataFrame:
    """Return the ``keep`` columns plus ``language``, ``confidence``, ``text_language`` and ``accepted`` for each row.

    ``df`` must have ``text``, a ``declared`` language tag and an ``address`` (a URL or source name).
    ``text_language`` is the text-only prediction. Each level of the host prior contributes a pseudo-count of
    ``prior_strength`` texts to the level below it.

    Null or unknown declared languages and null addresses contribute no evidence. Text that is null, has no letters
    or is mostly in an unknown alphabet gets a null language and confidence 0, and is not accepted. Texts are never
    truncated, ties are broken alphabetically, and duplicate rows are each counted and returned.
    Other columns are ignored regardless of name. Empty input produces empty output.
    """
    evidence = {
        "declared": language_code("declared"),
        "host": extract_host("address"),
        "text": F.col("text"),
    }
    inputs = df.select(
        F.struct(*keep).alias("kept"),
        *(value.alias(name) for name, value in evidence.items()),
    )
    with limit_arrow_batch_size(df.sparkSession):
        votes = _votes(inputs.fillna(""), model)
    priors = stash(_compute_priors(votes, model, prior_strength))
    joined = votes.join(priors, ["host", "declared", "language"], "left")
    prior = F.when(F.col("host") == "", F.col("overall")).otherwise(
        _smooth_prior("host", "vote", F.lit(1), prior_strength)
    )
    weighted = joined.withColumn(
        "weight",
        F.col("vote")
        * (prior + PROBABILITY_FLOOR)
        * (F.col("if_declared") + PROBABILITY_FLOOR),
    )
    predictions = weighted.groupBy("item").agg(
        F.first("kept").alias("kept"),
        F.expr("min(struct(-weight, language)).language AS language"),
        F.expr("coalesce(round(max(weight) / sum(weight), 9), 0) AS confidence"),
        F.expr("min(struct(-vote, language)).language AS text_language"),
    )
    is_accepted = F.isnotnull("language") & (F.col("confidence") >= min_confidence)
    return predictions.select(
        "kept.*",
        "language",
        "confidence",
        "text_language",
        is_accepted.alias("accepted"),
    )


def filter_identified_documents(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` accepted by :func:`identify_languages`, with ``lang`` set to the predicted language.

    ``lang`` is used as the declared language and ``source`` as the address. All other columns are unchanged.
    """
    doc_key = document_key("text", "lang", "source")
    inputs = docs.select(
        doc_key,
        "text",
        F.col("lang").alias("declared"),
        F.col("source").alias("address"),
    )
    predictions = identify_languages(inputs, model, ["doc", "declared"], min_confidence)
    changes = predictions.filter("NOT (accepted AND language <=> declared)").select(
        "doc", "language", "accepted"
    )
    accepted_docs = (
        pack_rows(docs, doc_key)
        .join(stash(changes.distinct()), "doc", "left")
        .filter("accepted IS NOT FALSE")
    )
    return accepted_docs.select(
        F.col("row").withField("lang", F.coalesce("language", "row.lang")).alias("row")
    ).select("row.*")


def _votes(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per ``item`` and candidate ``language``, with the text-only posterior as ``vote``.

    An item with no candidates gets one row with nulls. Texts are materialised between language blocks, if there are several.
    """
    df = df.withColumn("so_far", F.lit(None).cast(_CANDIDATES_TYPE))
    num_scored = 0
    for block in model.blocks():
        num_scored += len(block.languages)
        if num_scored < model.size:
            update_scores = to_batch_function(
                lambda text, previous_scores: (
                    text,
                    list(_score_languages(text, previous_scores, block).items()),
                )
            )
            df = stash(
                derive_columns(
                    df,
                    ["text", "so_far"],
                    update_scores,
                    f"text string, so_far {_CANDIDATES_TYPE}",
                )
            )
    compute_votes = to_batch_function(
        lambda text, previous_scores: (
            _posterior(_score_languages(text, previous_scores, block)),
        )
    )
    with_votes = derive_columns(
        df, ["text", "so_far"], compute_votes, f"votes {_CANDIDATES_TYPE}"
    )
    with_ids = with_votes.withColumn("item", F.monotonically_increasing_id())
    return stash(
        with_ids.selectExpr(
            "item",
            "kept",
            "host",
            "declared",
            "inline_outer(votes) AS (language, vote)",
        )
    )


def _score_languages(
    text: str, previous_scores: list[dict] | None, block: LanguageBlock
) -> dict[str, float]:
    """Merge this block's log-likelihoods with those of previous blocks and prune languages far below the best."""
    scores = {
        candidate["language"]: candidate["score"] for candidate in previous_scores or ()
    } | block.score(text)
    threshold = max(scores.values(), default=0) - _PRUNING_MARGIN
    return {language: score for language, score in scores.items() if score > threshold}


def _posterior(scores: dict[str, float]) -> list[tuple[str, float]]:
    max_score = max(scores.values(), default=0)
    total = sum(math.exp(score - max_score) for score in scores.values())
    return [
        (language, math.exp(score - max_score) / total)
        for language, score in scores.items()
    ]


def _compute_priors(
    votes: DataFrame, model: LanguageModel, prior_strength: float
) -> DataFrame:
    """Compute corpus statistics for each observed combination of ``host``, ``declared`` tag and ``language``.

    Returns the language's corpus-wide share (``overall``), its ``prior`` from the levels above the host, the host's
    vote totals, and the likelihood of the declared tag given the language (``if_declared``).
    """
    vote_totals = (
        votes.filter("vote IS NOT NULL")
        .groupBy("host", "declared", "language")
        .agg(F.sum("vote").alias("vote"))
    )
    domain = F.coalesce(
        F.nullif(F.regexp_extract("host", _DOMAIN_PATTERN, 1), F.lit("")), "host"
    )
    # Hosts without a dot share the empty suffix. Use a sentinel to keep texts without an address out of that group.
    suffix = F.when(F.col("host") == "", ".").otherwise(
        F.regexp_extract("host", r"\.([^.]+)$", 1)
    )
    vote_totals = vote_totals.withColumns({"domain": domain, "suffix": suffix})
    known_languages = model.languages.selectExpr(
        "language AS declared", "true AS is_known"
    )
    vote_totals = stash(vote_totals.join(known_languages, "declared", "left"))

    (num_texts,) = vote_totals.agg(F.zeroifnull(F.sum("vote"))).first()
    overall_share = ((1 + F.sum("vote")) / (model.size + num_texts)).alias("overall")
    language_stats = vote_totals.groupBy("language").agg(
        overall_share, F.expr("sum(IF(is_known, vote, 0)) AS tagged_votes")
    )
    tag_stats = vote_totals.groupBy("declared", "language").agg(
        F.sum("vote").alias("tag_votes")
    )
    priors = vote_totals.join(language_stats, "language").join(
        tag_stats, ["declared", "language"]
    )
    for level in ("suffix", "domain", "host"):
        priors = priors.join(_tally(vote_totals, level), [level, "language"])

    tld_language = recode(
        "suffix",
        {
            tld: language
            for language, tlds in COUNTRY_TLDS_BY_LANGUAGE.items()
            for tld in tlds.split()
        },
    )
    languages_with_tld = model.languages.filter(
        F.col("language").isin(*COUNTRY_TLDS_BY_LANGUAGE)
    ).toDF("usual")
    tld_prior = _SUFFIX_TRUST * F.expr("int(usual = language)") + (
        1 - _SUFFIX_TRUST
    ) * F.col("overall")
    # Safe to broadcast: ``languages_with_tld`` has at most one row per entry in ``COUNTRY_TLDS_BY_LANGUAGE``.
    priors = priors.join(
        F.broadcast(languages_with_tld), tld_language == F.col("usual"), "left"
    )
    priors = priors.withColumn("prior", F.coalesce(tld_prior, "overall"))
    for level, child_level in (("suffix", "domain"), ("domain", "host")):
        priors = priors.withColumn(
            "prior",
            _smooth_prior(
                level,
                f"{child_level}_votes",
                F.col(f"{child_level}_texts"),
                prior_strength,
            ),
        )

    tag_prior = (
        _DECLARATION_TRUST * F.expr("int(declared = language)")
        + (1 - _DECLARATION_TRUST) / model.size
    )
    known_tag_likelihood = (F.col("tag_votes") + prior_strength * tag_prior) / (
        F.col("tagged_votes") + prior_strength
    )
    tag_likelihood = (
        F.when(F.col("is_known"), known_tag_likelihood)
        .otherwise(1.0)
        .alias("if_declared")
    )
    return priors.select(
        "host",
        "declared",
        "language",
        "overall",
        "prior",
        "host_votes",
        "host_texts",
        tag_likelihood,
    )


def _tally(vote_totals: DataFrame, level: str) -> DataFrame:
    """Sum votes by ``level`` and language, and add each group's text count. Each window has one row per language."""
    votes = vote_totals.groupBy(level, "language").agg(
        F.sum("vote").alias(f"{level}_votes")
    )
    return votes.withColumn(
        f"{level}_texts", F.sum(f"{level}_votes").over(Window.partitionBy(level))
    )


def _smooth_prior(
    level: str, own_votes_col: str, own_text_count: Column, prior_strength: float
) -> Column:
    """Update ``prior`` with the group's votes at ``level``, leaving out the member's own to avoid double counting."""
    other_votes = F.greatest(F.col(f"{level}_votes") - F.col(own_votes_col), F.lit(0.0))
    return (other_votes + prior_strength * F.col("prior")) / (
        F.col(f"{level}_texts") - own_text_count + prior_strength
    )
