"""Skill features: family flags, lexicon mentions and token counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import presets
from ..functions.text import has_whole_word, lower_text, tokens


def family_flags(families, text: Column | None = None) -> dict[str, Column]:
    """One 0/1 column per family: any word of it as a whole word in the
    lower-cased requirements (null as '')."""
    text = lower_text("job_requirements") if text is None else text
    return {name: has_whole_word(text, words) for name, words in families}


def flag_column_names(families) -> list[str]:
    return [f"_flag{i}" for i in range(len(families))]


def with_family_flags(df: DataFrame, families) -> DataFrame:
    """Add the family flags as columns _flag0.._flagN (dictionary order)."""
    flags = family_flags(families)
    return df.withColumns({f"_flag{i}": c for i, c in enumerate(flags.values())})


def family_rows(families, value_exprs) -> Column:
    """An array of one struct per family, for ``inline`` into long form.

    ``value_exprs(i, name)`` returns the struct fields for family i.
    """
    return F.array(*[F.struct(F.lit(name).alias("skill"),
                              F.lit(i).alias("family_index"),
                              *value_exprs(i, name))
                     for i, (name, _) in enumerate(families)])


def skill_flags(cleaned: DataFrame, families=presets.SALARY_FAMILIES) -> DataFrame:
    """Long form: one row per cleaned posting and family, zeros kept."""
    flagged = with_family_flags(cleaned.select("source_platform", "seq", "job_requirements"),
                                families)
    rows = family_rows(families, lambda i, n: [F.col(f"_flag{i}").alias("flag")])
    return flagged.select("source_platform", "seq", F.inline(rows)).select(
        "source_platform", "seq", "skill", "flag")


def lexicon_skills(text: Column, hard=presets.MAIN_HARD_SKILLS, soft=presets.MAIN_SOFT_SKILLS) -> Column:
    """The distinct lexicon skills among the tokens of lower-cased text."""
    return F.array_intersect(tokens(text), F.array(*[F.lit(w) for w in dict.fromkeys(hard + soft)]))


def skill_mentions(cleaned: DataFrame, hard=presets.MAIN_HARD_SKILLS,
                   soft=presets.MAIN_SOFT_SKILLS) -> DataFrame:
    """One row per cleaned posting and distinct lexicon skill in its
    requirements, classed 'Hard Skill' or 'Soft Skill'.

    Tokens are runs of a-z 0-9 + # . / between word boundaries, so 'c++'
    gives 'c' and 'node.js' stays whole. Postings without a skill drop out.
    """
    found = lexicon_skills(F.lower(F.col("job_requirements")), hard, soft)
    return (cleaned.select("source_platform", "seq", "experience_group", "education_min",
                           F.explode(found).alias("skill"))
            .withColumn("skill_type", F.when(F.col("skill").isin(hard), F.lit("Hard Skill"))
                        .otherwise(F.lit("Soft Skill"))))


def token_frequency(cleaned: DataFrame) -> DataFrame:
    """Every token occurrence in the lower-cased requirements, counted."""
    return (cleaned.select(F.explode(tokens(F.lower(F.col("job_requirements")))).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("count")))
