"""A positional inverted index with phrase and proximity search, in DataFrame operations alone.

The index is a stored table of postings: the 64-bit hash of a term, document and position. Each task writes its
documents' postings as one segment in term order, so building it needs no shuffle. A search starts from the postings of
each phrase's rarest term and intersects them with the others', shifted by their offsets. Lists are always joined on
document and position as well, so the commonest term is spread over all tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.frames import ROW_KEY, broadcast_if_small, row_key
from candlewick.llm.text import ALPHANUMERIC_TOKEN_PATTERN, lower_ascii
from candlewick.operators.lookup import Lookup
from candlewick.sources.scratch import materialize

# No word is empty, so this term can mark the end of each document. Its position is the number of words.
_END_TOKEN = ""
_CANDIDATE_KEY = ["phrase_id", *ROW_KEY, "start"]


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(
        F.coalesce(text.cast("string"), F.lit("")), F.lit(ALPHANUMERIC_TOKEN_PATTERN), 0
    )


def extract_terms(text: Column) -> Column:
    """The words of a text as the index holds them."""
    return F.transform(_tokenize(text), lower_ascii)


@dataclass(frozen=True)
class PositionalIndex:
    """Stored `postings`: term, the row key and doc_id of the document, and the position counted from 0."""

    postings: DataFrame

    def documents(self) -> DataFrame:
        """The row key, doc_id and n_words of every indexed row."""
        ends = self.postings.filter(F.col("term") == F.xxhash64(F.lit(_END_TOKEN)))
        return ends.select(*ROW_KEY, "doc_id", F.col("position").alias("n_words"))

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """A row for each term of each phrase, with `rarity` 1 for the rarest. Phrases with an unseen term are gone."""
        words = F.posexplode("terms").alias("offset", "word")
        terms = phrases.select("phrase_id", F.size("terms").alias("length"), words)
        terms = terms.withColumn("term", F.xxhash64("word"))
        frequencies = self.postings.groupBy("term").agg(F.count("*").alias("frequency"))
        frequencies = materialize(
            frequencies.join(terms.select("term").distinct(), "term")
        )
        of_phrase = Window.partitionBy("phrase_id")
        ranked = (
            Lookup(frequencies, ["term"])
            .join(terms, salt_by="phrase_id")
            .withColumn(
                "rarity", F.row_number().over(of_phrase.orderBy("frequency", "offset"))
            )
            .withColumn("seen", F.count("*").over(of_phrase))
        )
        return materialize(
            ranked.filter("seen = length").select(
                "phrase_id", "length", "offset", "term", "rarity"
            )
        )

    def _intersect(
        self, candidates: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
    ) -> DataFrame:
        """A row for each of `terms` that `postings` has within `slop` of where a candidate expects it."""
        of_phrase = Lookup(terms.select("phrase_id", "offset", "term"), ["phrase_id"])
        expected = of_phrase.join(candidates, salt_by="id_hash")
        place = F.col("start") + F.col("offset")
        expected = expected.withColumn(
            "position",
            F.explode(F.sequence(place - slop, place + slop)) if slop else place,
        )
        found = expected.join(postings, [*ROW_KEY, "position", "term"], "left_semi")
        return found.select(*_CANDIDATE_KEY, "length", "offset").distinct()

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Every match of `phrases`, which have a unique `phrase_id` and `terms`: phrase_id, row key, start and length.

        The rarest term fixes the start, the first of them if several tie. Each other term must stand within `slop`
        positions of its place in the phrase, so 0 finds exact phrases. Repeated rows have their matches once.
        """
        terms = self._by_rarity(phrases)
        rarest = Lookup(terms.filter("rarity = 1"), ["term"]).join(
            self.postings, salt_by="position"
        )
        candidates = rarest.withColumn(
            "start", F.col("position") - F.col("offset")
        ).select(*_CANDIDATE_KEY, "length")

        # The second rarest term removes nearly all chance candidates before the long lists of common terms are read.
        second = terms.filter("rarity = least(2, length)")
        lists = Lookup(second.select("term").distinct(), ["term"]).join(
            self.postings, "left_semi", salt_by="position"
        )
        candidates = materialize(
            self._intersect(candidates, second, lists, slop).drop("offset")
        )

        documents = broadcast_if_small(
            materialize(candidates.select(*ROW_KEY).distinct())
        )
        found = self._intersect(
            candidates, terms, self.postings.join(documents, ROW_KEY, "left_semi"), slop
        )
        return (
            found.groupBy(*_CANDIDATE_KEY, "length")
            .count()
            .filter("count = length")
            .drop("count")
        )


def build_index(
    docs: DataFrame, vocabulary: DataFrame | None = None, path: str | None = None
) -> PositionalIndex:
    """Index the whole `text` of every row of `docs`, in the new folder `path` or in scratch space.

    If the phrases to be sought are known, a `vocabulary` with their `term`s leaves out the lists that no search would
    read. A null text has no words.
    """
    words = F.posexplode(F.array_append(_tokenize(F.col("text")), _END_TOKEN)).alias(
        "position", "word"
    )
    postings = docs.select(*row_key(), "doc_id", "text").select(
        *ROW_KEY, "doc_id", words
    )
    # A term that is known not to be null is not computed a second time for the join's null check.
    term = F.coalesce(lower_ascii(F.col("word")), F.lit(_END_TOKEN))
    postings = postings.select(term.alias("term"), *ROW_KEY, "doc_id", "position")
    if vocabulary is not None:
        wanted = (
            vocabulary.select("term")
            .union(docs.sparkSession.range(1).select(F.lit(_END_TOKEN)))
            .distinct()
        )
        postings = Lookup(materialize(wanted), ["term"]).join(
            postings, "left_semi", salt_by="position"
        )
    segments = postings.withColumn("term", F.xxhash64("term")).sortWithinPartitions(
        "term"
    )
    if path is None:
        return PositionalIndex(materialize(segments))
    segments.write.parquet(path)
    return PositionalIndex(docs.sparkSession.read.parquet(path))
