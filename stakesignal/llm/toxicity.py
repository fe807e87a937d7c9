"""Score toxicity with gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The features are lexicon densities, the proximity of lexicon terms to second-person pronouns, and the
rates of uppercase letters, punctuation and obfuscated spellings. A short static list of insults is
supplemented by a lexicon learned from the labels. Training features use out-of-fold lexicons to avoid
target leakage, so the trees learn how reliable a learned lexicon is on unseen text.
"""

import unicodedata
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakesignal.llm.corpus import text_or_empty
from stakesignal.llm.lexicon import Lexicon, fold_disguised, learn_lexicons, word_terms
from stakesignal.llm.words import TokenizedTexts
from stakesignal.llm.workers import apply_text_udf
from stakesignal.operators.lineage import materialize, release

THRESHOLD = 0.5

# Fold 0 is held out for calibration. The trees are trained on the remaining folds.
FOLDS = 4
TREES = 15
TREE_DEPTH = 3
LEAF_EXAMPLES = 3
STEP_SIZE = 0.2
# The gain of the best spurious split shrinks with sample size, so minInfoGain is this value divided by that size.
CHANCE_GAIN = 10.0
# Split points are quantiles. Lexicon features are zero in most texts, so few split points fall in the useful range.
SPLIT_POINTS = 256

# Common insults and second-person pronouns in English, German, French and Spanish.
INSULTS = (
    "clown disgusting dumb fool idiot idiots imbecile jerk loser losers moron morons pathetic scum stupid trash "
    "worthless abschaum depp dummkopf trottel versager abruti connard crétin imbécile ordure escoria estúpido idiota "
    "imbécil"
)
SECOND_PERSON = "you your yours yourself du dich dir dein deine euch tu toi vous votre tú usted ustedes vosotros"
# An insult counts as targeted if it is within this many words of a second-person pronoun.
MAX_TARGET_DISTANCE = 5
# Symbols that mask a letter within a word.
MASK_CHARS = "*@$#!"

_LOWER, _UPPER, _DIGIT, _PUNCTUATION, _EXCLAMATION, _MASK = (
    1 << bit for bit in range(6)
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. If the training data lacks a class, ``trees`` is None and every text scores ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> ToxicityModel:
    """Train a model on the full texts of up to ``max_examples`` labelled ids, sampled by a seeded hash.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null ids and labels are dropped. A text with
    multiple labels is toxic if any of them is positive. With no valid labels, every score is 0.
    """
    examples = _build_training_examples(docs, labels, max_examples, seed)
    base_rate, train_count = examples.agg(
        F.avg("label"), F.count_if(F.col("fold") > 0)
    ).first()
    if not train_count or base_rate in (0, 1):
        return ToxicityModel(base_rate or 0.0)
    *out_of_fold_lexicons, lexicon = learn_lexicons(examples, FOLDS, base_rate)
    fold_features = (
        examples.filter(F.col("fold") == fold).select(
            "label", "fold", _build_features(examples, out_of_fold_lexicons[fold])
        )
        for fold in range(FOLDS)
    )
    features_df = materialize(reduce(DataFrame.union, fold_features).hint("rebalance"))
    release(examples)
    classifier = GBTClassifier(
        maxIter=TREES,
        maxDepth=TREE_DEPTH,
        maxBins=SPLIT_POINTS,
        minInstancesPerNode=LEAF_EXAMPLES,
        minInfoGain=CHANCE_GAIN / train_count,
        stepSize=STEP_SIZE,
        seed=seed,
    )
    gbt_model = (
        classifier.fit(features_df.filter("fold > 0"))
        .setPredictionCol("")
        .setRawPredictionCol("")
    )
    # Add (0, 0) and (1, 1) so the curve does not degenerate if the calibration fold lacks a class.
    endpoints = docs.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS raw", "id AS label"
    )
    calibration_df = (
        _with_raw_score(features_df.filter("fold = 0"), gbt_model)
        .select("raw", "label")
        .union(endpoints)
    )
    return ToxicityModel(
        base_rate,
        lexicon,
        gbt_model,
        IsotonicRegression(featuresCol="raw").fit(calibration_df),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``toxicity`` column, the probability (0 to 1) that ``text`` is toxic.

    Null text is scored as empty, and long texts are not truncated. Scores depend only on the text, not
    on ids, duplicates or other columns. Calibration maps many texts to the same score, and a score
    equal to the threshold counts as toxic. Empty input returns no rows.
    """
    scored = _score_documents(docs, model)
    return scored.select(
        F.col("doc").withField("toxicity", F.col("prediction")).alias("doc")
    ).select("doc.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns."""
    return (
        _score_documents(docs, model)
        .filter(F.col("prediction") < threshold)
        .select("doc.*")
    )


def extract_features(texts: list[bytes], lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Return the dense features keyed by name, each with one value per text."""
    tokens = TokenizedTexts(texts, fold_disguised)
    word_counts = np.maximum(np.diff(tokens.offsets), 1)
    vocab_positions, token_ids = tokens.vocabulary()
    core_weights, learned_weights = lexicon.weigh(word_terms(tokens, vocab_positions))
    is_listed, is_pronoun = (
        np.isin(tokens.hashes[vocab_positions], _hash_words(names))
        for names in (INSULTS, SECOND_PERSON)
    )

    features = {"log_words": np.log(word_counts)}
    lexicons = {
        "listed": is_listed,
        "core": core_weights,
        "learned": learned_weights,
        "trusted": np.maximum(is_listed, core_weights),
    }
    for name, weights in lexicons.items():
        hits = np.flatnonzero((weights > 0)[token_ids])
        text_indices = tokens.text_of[hits]
        hit_weights = weights[token_ids[hits]]
        features[f"{name}_weight"] = np.bincount(text_indices, hit_weights, len(texts))
        features[f"{name}_density"] = features[f"{name}_weight"] / word_counts
        features[f"{name}_strongest"] = _max_by_group(
            text_indices, hit_weights, len(texts)
        )

    insult_positions = np.flatnonzero((is_listed | (core_weights > 0))[token_ids])
    distances = _nearest_distances(
        insult_positions, np.flatnonzero(is_pronoun[token_ids]), tokens.text_of
    )
    features["second_person_nearness"] = _max_by_group(
        tokens.text_of[insult_positions], 1 / np.maximum(distances, 1), len(texts)
    )
    features["aimed_insults"] = np.bincount(
        tokens.text_of[insult_positions], distances <= MAX_TARGET_DISTANCE, len(texts)
    )
    return features | _style_features(tokens, word_counts)


def _style_features(
    tokens: TokenizedTexts, word_counts: np.ndarray
) -> dict[str, np.ndarray]:
    char_classes = tokens.map_chars(_character_class, np.uint8)
    is_letter = char_classes & (_LOWER | _UPPER) > 0
    is_upper = char_classes == _UPPER
    is_between_letters = np.roll(is_letter, 1) & np.roll(is_letter, -1)
    is_repeated = is_letter & (tokens.folded == np.roll(tokens.folded, 1))
    char_counts = np.diff(tokens.text_starts)
    return {
        "capitals": tokens.count_chars(is_upper) / char_counts,
        "shouting": tokens.count_chars(is_upper & np.roll(is_upper, 1)) / char_counts,
        "punctuation": tokens.count_chars(char_classes & _PUNCTUATION > 0)
        / char_counts,
        "exclamations": tokens.count_chars(char_classes & _EXCLAMATION > 0)
        / word_counts,
        "disguised_letters": tokens.count_chars(
            is_between_letters & (char_classes & (_DIGIT | _MASK) > 0)
        )
        / word_counts,
        "stretched_letters": tokens.count_chars(is_repeated & np.roll(is_repeated, 1))
        / word_counts,
    }


def _character_class(char: str) -> int:
    if char.isalpha():
        return _UPPER if char.isupper() else _LOWER
    is_punct_or_symbol = unicodedata.category(char)[0] in "PS"
    return (
        _DIGIT * char.isdigit()
        + _PUNCTUATION * is_punct_or_symbol
        + _EXCLAMATION * (char in "!?")
        + _MASK * (char in MASK_CHARS)
    )


def _nearest_distances(
    positions: np.ndarray, targets: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return the distance in words from each position to the nearest target in the same text, or infinity if none."""
    if not len(targets):
        return np.full(len(positions), np.inf)
    nearest = targets.take(
        np.searchsorted(targets, positions) + [[-1], [0]], mode="clip"
    )
    return np.where(
        text_indices[nearest] == text_indices[positions],
        abs(nearest - positions),
        np.inf,
    ).min(axis=0)


def _max_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    max_values = np.zeros(num_groups)
    np.maximum.at(max_values, group_ids, values)
    return max_values


@cache
def _hash_words(names: str) -> np.ndarray:
    return TokenizedTexts([names.encode()], fold_disguised).hashes


def _feature_rows(lexicon: Lexicon, texts: list[bytes]) -> pa.Array:
    matrix = np.stack(
        list(extract_features(texts, lexicon).values()), axis=1, dtype=float
    )
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * matrix.shape[1], matrix.ravel()
    )


def _build_features(docs: DataFrame, lexicon: Lexicon) -> Column:
    values = apply_text_udf(
        docs.sparkSession, partial(_feature_rows, lexicon), "array<double>"
    )
    return array_to_vector(values).alias("features")


def _with_raw_score(
    features_df: DataFrame, gbt_model: GBTClassificationModel
) -> DataFrame:
    return gbt_model.transform(features_df).withColumn(
        "raw", vector_to_array(F.col("probability"))[1]
    )


def _score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``prediction``, nesting the input columns in a ``doc`` struct to avoid name collisions with model columns."""
    doc = F.struct("*").alias("doc")
    if model.trees is None:
        return docs.select(doc, F.lit(float(model.base_rate)).alias("prediction"))
    return model.calibration.transform(
        _with_raw_score(
            docs.select(doc, _build_features(docs, model.lexicon)), model.trees
        )
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Materialize ``text``, ``label`` and ``fold``. Texts are deduplicated to prevent leakage across folds."""
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .dropna()
        .filter("toxic IN (0, 1)")
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    sampled_labels = doc_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id")).limit(
        max_examples
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = texts.groupBy("text").agg(F.max("label").alias("label"))
    return materialize(
        deduplicated.withColumn(
            "fold", F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(FOLDS))
        )
    )
