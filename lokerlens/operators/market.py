"""Labour-market views of the cleaned postings: skill bundles, gaps in the
skill lexicon, pay by employer size, normalised titles and salary estimates."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import presets
from ..functions.text import lower_text, round_half_even, strip_ws
from .clean import city_analysis
from .skills import family_flags, lexicon_skills

# A bracketed qualifier without a bracket inside.
INNER_BRACKETS = r"\([^()\[\]{}]*\)|\[[^()\[\]{}]*\]|\{[^()\[\]{}]*\}"


def skill_cooccurrence(cleaned: DataFrame) -> DataFrame:
    """Postings that mention both skills of each pair, and either one.

    Pairs are made inside each posting's own skill list, which the lexicon
    bounds. A skill paired with itself carries its own total.
    """
    skills = F.array_sort(lexicon_skills(F.lower("job_requirements")))
    pairs = F.flatten(F.transform("skills", lambda a, i: F.transform(
        F.slice("skills", i + 1, F.size("skills")), lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b")))))
    counts = (cleaned.select(skills.alias("skills")).select(F.inline(pairs))
              .groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("postings")))
    single = counts.where("skill_a = skill_b")
    return (counts.where("skill_a < skill_b")
            .join(single.select("skill_a", F.col("postings").alias("postings_a")), "skill_a")
            .join(single.select("skill_b", F.col("postings").alias("postings_b")), "skill_b")
            .select("skill_a", "skill_b", "postings", "postings_a", "postings_b"))


def skill_lexicon_gaps(cleaned: DataFrame) -> DataFrame:
    """Skill names on Glints postings in which the lexicon finds no skill,
    with the number of postings that list them."""
    names = F.transform(F.split(F.lower("job_requirements"), "[,|]"),
                        lambda n: strip_ws(F.regexp_replace(n, r"(?U)\s+", " ")))
    return (cleaned.where("source_platform = 'Glints'")
            .select(F.explode(F.array_distinct(names)).alias("skill_name"))
            .where("skill_name <> ''")
            .groupBy("skill_name").agg(F.count(F.lit(1)).alias("postings"))
            .where(F.size(lexicon_skills(F.col("skill_name"))) == 0))


def salary_by_company_size(cleaned: DataFrame) -> DataFrame:
    """Mean and exact median salary per band of company posting volume.

    Rows are counted per company and salary first, so that a dominant
    company reaches the later steps as its distinct salaries only.
    """
    salary = F.col("salary_avg_numeric")
    company = Window.partitionBy("company_name")
    counted = (cleaned.where("company_name is not null")
               .groupBy("company_name", salary).agg(F.count(F.lit(1)).alias("n"))
               .withColumns({"volume": F.sum("n").over(company), "lowest": F.min(salary).over(company)}))
    volume = F.col("volume")
    band = (F.when(volume == 1, "1").when(volume < 10, "2-9").when(volume < 100, "10-99")
            .when(volume < 1000, "100-999").otherwise("1000+"))
    return (counted.where(salary.isNotNull()).groupBy(band.alias("band"))
            .agg(F.count_if(salary == F.col("lowest")).alias("companies"),
                 round_half_even(F.sum(salary * F.col("n")) / F.sum("n")).alias("avg_salary"),
                 round_half_even(F.percentile(salary, F.lit(0.5), F.col("n"))).alias("median_salary"),
                 F.sum("n").alias("jumlah")))


def normalised_title(title: Column) -> Column:
    """Lower-cased title without bracketed qualifiers and punctuation.

    Each pass removes the innermost brackets; a title has at most as many
    levels as opening brackets. '+' and '#' stay, so C, C++ and C# differ.
    """
    low = F.lower(title)
    levels = F.array_repeat(F.lit(0), F.length(F.regexp_replace(low, r"[^(\[{]", "")))
    plain = F.aggregate(levels, low, lambda text, _: F.regexp_replace(text, INNER_BRACKETS, " "))
    return F.trim(F.regexp_replace(plain, r"[^\p{L}\p{M}\p{Nd}+#]+", " "))


def title_normalisation(cleaned: DataFrame) -> DataFrame:
    """Postings and spellings per normalised job title; each spelling is
    normalised once, after counting."""
    spellings = (cleaned.where("job_title is not null").groupBy("job_title")
                 .agg(F.count(F.lit(1)).alias("n")))
    return (spellings.groupBy(normalised_title(F.col("job_title")).alias("title"))
            .agg(F.sum("n").alias("postings"), F.count(F.lit(1)).alias("spellings")))


# Salary estimates ---------------------------------------------------------------

GROUPS = ["board", "city", "education_min", "experience_group"]
BOARDS = ["Glints", "LinkedIn", "Karir.com"]
LEAST_ROWS = 40


def salary_features(cleaned: DataFrame) -> DataFrame:
    """The inputs of the estimate, and ``part``: 0 or 1 for the half of the
    salaried rows that a row belongs to, null without a salary."""
    flags = family_flags(presets.SALARY_FAMILIES, lower_text("job_requirements"))
    board = F.when(F.col("source_platform").isin(BOARDS), F.col("source_platform")).otherwise("other")
    rows = cleaned.select(
        "source_platform", "seq", F.col("salary_avg_numeric").alias("salary_stated"),
        board.alias("board"), city_analysis("location").alias("city"), "education_min", "experience_group",
        *[c.cast("double").alias(f"flag_{i}") for i, c in enumerate(flags.values())])
    return rows.withColumn("part", F.when(F.col("salary_stated").isNotNull(),
                                          F.pmod(F.xxhash64("source_platform", "seq"), F.lit(2))))


def fitted(salaried: DataFrame, name: str) -> tuple[PipelineModel, DataFrame]:
    """A regression tree and the median salary of each of its leaves.

    The tree splits by the logarithm of the salary, which a few extreme
    salaries can't pull away from the rest. Its depth is the one with the
    smallest error on a fifth of the rows that is held back; depth 0 answers
    the median of all.
    """
    indexed = [f"{name}_{c}" for c in GROUPS]
    flags = [c for c in salaried.columns if c.startswith("flag_")]
    tree = DecisionTreeRegressor(featuresCol=f"{name}_features", labelCol="log_salary", predictionCol=name,
                                 maxBins=128, minInstancesPerNode=LEAST_ROWS // 2, seed=1)
    depth = TrainValidationSplit(
        estimator=tree, estimatorParamMaps=ParamGridBuilder().addGrid(tree.maxDepth, [0, 3, 12]).build(),
        evaluator=RegressionEvaluator(predictionCol=name, labelCol="log_salary", metricName="mae"),
        trainRatio=0.8, seed=1)
    model = Pipeline(stages=[
        StringIndexer(inputCols=GROUPS, outputCols=indexed, handleInvalid="keep"),
        VectorAssembler(inputCols=indexed + flags, outputCol=f"{name}_features"), depth,
    ]).fit(salaried.withColumn("log_salary", F.log1p("salary_stated")))
    leaves = model.transform(salaried).groupBy(name).agg(
        F.percentile_approx("salary_stated", 0.5).alias(f"{name}_salary"))
    return model, leaves


def salary_estimate(features: DataFrame) -> DataFrame:
    """An estimated salary for each row of ``salary_features``.

    Two trees are fitted, one on each half of the salaried rows. A salaried
    row is estimated by the tree that never saw it, any other row by both.
    Halves of under ``LEAST_ROWS`` rows are too few for a tree: then the
    estimate is the mean of all other stated salaries. Fewer than two
    salaried rows give null estimates.
    """
    salary = F.col("salary_stated")
    known = features.agg(F.count(salary).alias("n"), F.sum(salary).alias("total"), F.min(salary).alias("low"),
                         F.max(salary).alias("high"), F.count_if(F.col("part") == 0).alias("first")).first()
    rows = features
    if known.n < 2:
        return rows.select("source_platform", "seq", "salary_stated", F.lit(None).cast("double").alias("salary_estimate"))
    if min(known.first, known.n - known.first) < LEAST_ROWS:
        estimate = F.when(salary.isNull(), known.total / known.n).otherwise((known.total - salary) / (known.n - 1))
    else:
        for part in (0, 1):
            model, leaves = fitted(features.where(F.col("part") == part), f"tree{part}")
            # At most 2 ** 12 leaves.
            rows = model.transform(rows).join(F.broadcast(leaves), f"tree{part}", "left")
        first, second = F.col("tree0_salary"), F.col("tree1_salary")
        estimate = F.when(F.col("part") == 0, second).when(F.col("part") == 1, first).otherwise((first + second) / 2)
    return rows.select("source_platform", "seq", "salary_stated",
                       F.greatest(F.lit(known.low), F.least(F.lit(known.high), estimate)).alias("salary_estimate"))


def estimate_error(estimates: DataFrame) -> DataFrame:
    """Mean absolute error over the stated salaries, beside that of always
    answering their median."""
    salary = F.col("salary_stated")
    middle = estimates.agg(F.percentile_approx(salary, 0.5).alias("middle"))
    return estimates.where(salary.isNotNull()).join(F.broadcast(middle)).agg(
        F.count(F.lit(1)).alias("salaried"),
        F.avg(F.abs(salary - F.col("salary_estimate"))).alias("error"),
        F.avg(F.abs(salary - F.col("middle"))).alias("error_of_median"))
