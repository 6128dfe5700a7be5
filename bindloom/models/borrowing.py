"""Transfer learning from well-measured proteins (donors) to proteins with few measurements.

Related proteins bind similar molecules. A few dozen rows cannot determine the thousands of weights
in a head, but they are enough to fit a linear combination of a few donor heads to add to it. The
coefficients are a linear discriminant on the donor scores, shrunk towards zero. They are fitted on
the recipient's own rows, so an anti-correlated donor gets a negative coefficient and an unrelated
one a coefficient near zero.

Fitting is one fixed-size aggregation per protein, so it is insensitive to data skew across
proteins. Only the donor heads are collected to the driver.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    desc,
    get,
    lit,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from bindloom.functions.scalars import complex_literal, safe_divide
from bindloom.models.arrays import to_list_array, to_matrix
from bindloom.models.fingerprint_model import FingerprintModel
from bindloom.models.panel import flat_bias, protein_say
from bindloom.models.protein_head import BIAS, bit_scores
from bindloom.operators.tasks import make_batch_udf
from bindloom.settings import TransferSettings, Settings
from bindloom.sources.datasets import create_literal_df
from bindloom.sources.scratch import materialize

_PROTEIN_COLUMN = "protein_name"
_COUNT_COLUMNS = ("n_binders", "n_others")
_TRANSFER_SCHEMA = "protein_name string, flat_bias double, amounts array<double>"


def _minority_class_count() -> Column:
    """Return a group's effective sample size, approximately its minority-class row count."""
    n_binders, n_others = (F.sum(name).cast("double") for name in _COUNT_COLUMNS)
    return safe_divide(n_binders * n_others, n_binders + n_others).alias("evidence")


def _get_donor_weights(
    model: FingerprintModel, examples: DataFrame, settings: TransferSettings
) -> dict[str, list[float]]:
    """Return each donor's fingerprint bit weights, sorted by donor name."""
    if settings.donors:
        donors_df = model.table.where(col(_PROTEIN_COLUMN).isin(*settings.donors))
    else:
        evidence_df = examples.groupBy(_PROTEIN_COLUMN).agg(_minority_class_count())
        eligible_df = evidence_df.where(col("evidence") >= settings.donor_evidence)
        ranked_df = model.table.join(eligible_df, _PROTEIN_COLUMN).orderBy(
            desc("evidence"), _PROTEIN_COLUMN
        )
        donors_df = ranked_df.limit(settings.n_donors)
    heads = dict(donors_df.select(_PROTEIN_COLUMN, "weights").collect())
    if missing := sorted(set(settings.donors) - heads.keys()):
        raise ValueError(f"the model has no head for the donors {missing}")
    return {name: heads[name][:BIAS] for name in sorted(heads)}


def _score_with_donors(donors: np.ndarray, molecules: pa.Array) -> pa.ListArray:
    return to_list_array(bit_scores(donors, np.arange(len(donors)), molecules))


def _aggregate_moments(n_donors: int) -> Column:
    """Aggregate a group's binder fraction, per-class mean ``scores`` and mean pairwise products."""
    n_binders, n_others = map(col, _COUNT_COLUMNS)
    scores = [col("scores")[donor] for donor in range(n_donors)]
    products = [
        left * right for left, right in combinations_with_replacement(scores, 2)
    ]

    def weighted_means(values: list[Column], n_rows: Column) -> Column:
        return array(
            *[try_divide(F.sum(n_rows * value), F.sum(n_rows)) for value in values]
        )

    return struct(
        safe_divide(F.sum(n_binders), F.sum(n_binders + n_others)).alias(
            "binder_share"
        ),
        weighted_means(scores, n_binders).alias("binders"),
        weighted_means(scores, n_others).alias("others"),
        weighted_means(products, n_binders + n_others).alias("products"),
        _minority_class_count(),
    )


def _fit_discriminants(amount_variance: float, moments: pa.StructArray) -> pa.ListArray:
    """Return each protein's log-odds coefficient per donor score, followed by the intercept."""
    binder_means, other_means, product_means = (
        to_matrix(moments.field(name)) for name in ("binders", "others", "products")
    )
    binder_share, evidence = (
        moments.field(name).to_numpy() for name in ("binder_share", "evidence")
    )
    n_proteins, n_donors = binder_means.shape
    rows, columns = np.triu_indices(n_donors)
    scatter = np.empty((n_proteins, n_donors, n_donors))
    scatter[:, rows, columns] = scatter[:, columns, rows] = product_means
    for class_share, mean in (
        (binder_share, binder_means),
        (1 - binder_share, other_means),
    ):
        scatter -= np.einsum("p,pi,pj->pij", class_share, mean, mean)
    scatter += np.multiply.outer(1 / (evidence * amount_variance), np.eye(n_donors))
    coefs = np.linalg.solve(scatter, (binder_means - other_means)[..., None])[..., 0]
    return to_list_array(
        np.column_stack(
            [coefs, -(coefs * (binder_means + other_means) / 2).sum(axis=1)]
        )
    )


def _add_scaled_weights(head: Column, weights: list[float], coef: Column) -> Column:
    return zip_with(
        head, complex_literal(weights, "array<double>"), lambda x, y: x + coef * y
    )


@dataclass(frozen=True)
class Loans:
    """The head weights of the ``donors`` and a ``table`` of per-recipient transfer coefficients.

    ``amounts`` holds one coefficient per donor, followed by an offset to the recipient's bias.
    """

    donors: Mapping[str, list[float]]
    table: DataFrame

    @classmethod
    def fit(
        cls,
        model: FingerprintModel,
        examples: DataFrame,
        settings: Settings = Settings(),
    ) -> "Loans":
        """Fit the coefficients on ``examples``, the output of ``count_pairs``, which is read twice.

        Every non-donor protein with a non-null name and both classes is a recipient, whether or not
        it is in the model. Coefficients shrink as the evidence for a protein's own head grows, and
        are halved at about 50 minority-class rows. Without donors or examples the table is empty.
        """
        spark = examples.sparkSession
        donors = _get_donor_weights(model, examples, settings.borrowing)
        if not donors:
            return cls(donors, create_literal_df(spark, [], _TRANSFER_SCHEMA))
        score = partial(_score_with_donors, np.array([*donors.values()]))
        score_udf = make_batch_udf(spark, score, "array<double>", model.batch_size)
        has_head_df = model.table.select(_PROTEIN_COLUMN, lit(True).alias("has_head"))
        recipients_df = materialize(
            examples.where(~col(_PROTEIN_COLUMN).isin(*donors))
            .select(
                _PROTEIN_COLUMN,
                *_COUNT_COLUMNS,
                score_udf("molecule_smiles").alias("scores"),
            )
            .groupBy(_PROTEIN_COLUMN)
            .agg(
                _aggregate_moments(len(donors)).alias("moments"),
                flat_bias(*map(F.sum, _COUNT_COLUMNS), settings.training).alias(
                    "flat_bias"
                ),
            )
            .where(col("moments.evidence") > 0)
            .join(has_head_df, _PROTEIN_COLUMN, "left")
        )

        solve = partial(_fit_discriminants, settings.borrowing.amount_variance)
        log_odds = make_batch_udf(spark, solve, "array<double>")("moments")
        transfer_weight = 1 - when(
            col("has_head"), protein_say("moments.evidence")
        ).otherwise(0)
        scale = transfer_weight / (1 + settings.training.focal_gamma)
        coefs = transform("log_odds", lambda value: scale * value).alias("amounts")
        coefs_df = recipients_df.withColumn("log_odds", log_odds).select(
            _PROTEIN_COLUMN, "flat_bias", coefs
        )
        return cls(donors, coefs_df)

    def by_donor(self) -> DataFrame:
        """Return the coefficients in long format: ``protein_name``, ``donor`` and ``amount``.

        This shows which well-measured targets a sparsely measured protein resembles.
        """
        donor_names = complex_literal([*self.donors], "array<string>")
        exploded_df = self.table.select(
            _PROTEIN_COLUMN, "amounts", posexplode(donor_names).alias("place", "donor")
        )
        return exploded_df.select(
            _PROTEIN_COLUMN, "donor", get("amounts", "place").alias("amount")
        )

    def added_to(self, model: FingerprintModel) -> FingerprintModel:
        """Return the model with the transferred weights merged in, so scoring cost is unchanged.

        Recipients missing from the model get a new head. Heads of non-recipients are unchanged.
        """
        bias_only_head = array_append(array_repeat(lit(0.0), BIAS), col("flat_bias"))
        head = coalesce("weights", bias_only_head)
        coefs = col("amounts")
        basis_vectors = [
            *([*weights, 0.0] for weights in self.donors.values()),
            [0.0] * BIAS + [1.0],
        ]
        for index, vector in enumerate(basis_vectors):
            head = _add_scaled_weights(head, vector, coefs[index])
        weights = when(coefs.isNotNull(), head).otherwise(col("weights"))
        joined_df = model.table.join(self.table, _PROTEIN_COLUMN, "full")
        return replace(
            model, table=joined_df.select(_PROTEIN_COLUMN, weights.alias("weights"))
        )
