"""Line-first cleaning of documents, in SQL functions only.

Lines are judged before documents: a line that looks like navigation, boilerplate or
text without sentence punctuation is removed. A document is rejected when too much of
it went with such lines, or when it is too short or repeats itself too much.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_REMOVED_PERCENT = 50

#: Fixed phrases of page furniture, searched in lower-cased lines of at most so many
#: characters; longer ones are prose that happens to use such a phrase.
BOILERPLATE_CHARS = 200
BOILERPLATE = (
    "accept cookies|uses cookies|cookie policy|privacy policy|terms of use|terms of service|all rights reserved"
    "|enable javascript|javascript is disabled|lorem ipsum|click here|sign up for|subscribe to our|share this"
    "|follow us on|skip to content|read more|powered by"
)
#: Lines that are a single menu item.
NAVIGATION = r"^ *(home|menu|search|login|log in|contact|about us|next|previous) *$"
#: Menus and breadcrumbs: short items divided by bars, arrows or bullets, and how many
#: characters a line has per divider at most. Quotation marks and dots within words divide nothing.
DIVIDERS, CHARS_PER_DIVIDER = "|»›•·>", 50
NO_DIVIDERS = r"«[^«»]*»|»[^«»]*«|‹[^‹›]*›|›[^‹›]*‹|(?<=\p{L})·(?=\p{L})"
#: The end of a sentence, anywhere in the line: long lines may be cut within a sentence.
#: Marks of scripts other than Latin need no space after them. Thai and Lao have none, so
#: a run of their letters counts.
SENTENCE_END = (
    r"[.!?;:…][\"'”’»)\]]*([ \t-\r]|$)"
    r"|[。！？｡।॥؟۔։።។။།]|\p{IsThai}{20}|\p{IsLao}{20}"
)
#: Symbols that sentences hardly use, and how many characters a line has per symbol at least.
SYMBOLS, CHARS_PER_SYMBOL = "#*$%&|<>", 20

JUDGED = """
transform(array(named_struct(
    'lines', filter(split({text}, '\\n'), line -> line rlike '[^ \\t-\\r]'),
    'words', split(trim(BOTH ' \\t\\n\\u000b\\u000c\\r' FROM {text}), '[ \\t-\\r]+')
)), t -> named_struct(
    'n_words', if(t.words[0] = '', 0L, CAST(size(t.words) AS BIGINT)),
    'word_chars', CAST(length(regexp_replace({text}, '[ \\t-\\r]+', '')) AS BIGINT),
    'n_symbols', CAST(length(regexp_replace({text}, '[^{symbols}]+', '')) AS BIGINT),
    'n_dup_lines', CAST(size(t.lines) - size(array_distinct(t.lines)) AS BIGINT),
    'n_repeat_words', {repeat_words},
    'n_lines', CAST(size(t.lines) AS BIGINT),
    'clean_lines', filter(t.lines, line -> {good_line})
))[0]
"""

#: Windows of three words are compared by hash; equal hashes lie side by side once sorted.
#: A window adds the words that the repeated window before it does not cover.
REPEAT_WORDS = """
transform(array(transform(t.words, (word, i) -> xxhash64(word, get(t.words, i + 1), get(t.words, i + 2), i < size(t.words) - 2))), windows ->
    if(size(array_distinct(windows)) = size(windows), 0L,
        transform(array(array_sort(transform(windows, (hash, i) -> named_struct('hash', hash, 'at', i)))), s ->
            aggregate(
                array_sort(transform(filter(s, (w, i) -> w.at < size(s) - 2 AND (w.hash <=> get(s, i - 1).hash OR w.hash <=> get(s, i + 1).hash)), w -> w.at)),
                named_struct('n', 0L, 'last', -3),
                (sum, at) -> named_struct('n', sum.n + least(3, at - sum.last), 'last', at),
                sum -> sum.n))[0]))[0]
"""

GOOD_LINE = """
line rlike '{sentence_end}' AND {chars_per_symbol} * length(regexp_replace(line, '[^{symbols}]+', '')) <= length(line)
AND NOT lower(line) rlike '{navigation}' AND NOT (length(line) <= {boilerplate_chars} AND lower(line) rlike '{boilerplate}')
AND NOT (line rlike '[{dividers}].*[{dividers}]' AND length({found_dividers}) >= 2 AND length(line) <= {chars_per_divider} * length({found_dividers}))
"""


def _quoted(pattern: str) -> str:
    """A regular expression as the inside of a SQL string."""
    return pattern.replace("\\", "\\\\").replace("'", "\\'")


def line_report(text_column: str = "text") -> Column:
    """One struct per document: counts over words and lines, and the lines that pass.

    Words are runs of characters other than ASCII white space. A null text counts as
    empty. The struct is built in one expression, so the text is split once.
    """
    text = f"coalesce(`{text_column}`, '')"
    found_dividers = f"regexp_replace(regexp_replace(line, '{_quoted(NO_DIVIDERS)}', ''), '[^{DIVIDERS}]+', '')"
    good = GOOD_LINE.format(
        boilerplate_chars=BOILERPLATE_CHARS, dividers=DIVIDERS, chars_per_divider=CHARS_PER_DIVIDER, found_dividers=found_dividers,
        sentence_end=_quoted(SENTENCE_END), chars_per_symbol=CHARS_PER_SYMBOL, symbols=SYMBOLS, navigation=_quoted(NAVIGATION), boilerplate=BOILERPLATE
    )
    return F.expr(JUDGED.format(text=text, symbols=SYMBOLS, repeat_words=REPEAT_WORDS, good_line=good))


def clean_lines(docs: DataFrame, text_column: str = "text", result: str = "quality") -> DataFrame:
    """Add the struct column ``result`` with the verdict on each document.

    Its fields are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal
    to an earlier one), ``n_repeat_words`` (words in three-word windows that occur twice or
    more), ``base_failed`` (too short or too repetitive), ``clean_text`` (the lines that
    pass) and ``kept``. All rows stay; null and empty texts are not kept. An input column
    named like ``result`` is replaced.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != result]
    q = lambda name: F.col(f"{result}.{name}")
    lost = 100 * (q("word_chars") - q("clean_chars")) > MAX_REMOVED_PERCENT * q("word_chars")
    base_failed = (q("n_words") < MIN_WORDS) | (100 * q("n_repeat_words") > MAX_REPEATED_PERCENT * q("n_words"))
    clean_text = F.array_join(q("clean_lines"), "\n")
    counted = docs.select(*others, line_report(text_column).alias(result))
    measured = counted.withColumn(result, F.col(result).withField("clean_text", clean_text))
    measured = measured.withColumn(result, F.col(result).withField("clean_chars", F.length(F.regexp_replace(q("clean_text"), r"[ \t-\r]+", ""))))
    return measured.withColumn(
        result,
        F.struct(
            *(q(n).alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text")),
            base_failed.alias("base_failed"),
            (~base_failed & ~lost).alias("kept"),
        ),
    )
