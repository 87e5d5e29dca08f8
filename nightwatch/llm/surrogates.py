"""Replacement of personal data by surrogates of the same kind.

Mail addresses, telephone, card, account, passport and social security
numbers, network addresses, keys, passwords and names after a title are
replaced everywhere by values drawn from a keyed digest of the entity.  Equal entities get equal
surrogates, also when written in another format or case, and different ones
never share one.  Digits, vowels and consonants stay such, within their
script; titles and the last two letters of a name stay, since they show its
gender.  Each part of a name has its own surrogate, which also replaces the
part where it stands alone in the same text.  Card and account numbers (IBAN)
count only with valid check digits, and get valid ones.  Only DataFrame
functions are used.

Patterns repeat nothing more often than a real entity can, or never give back
what they took, so that no text makes them slow or exhausts the stack.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatch.session import store

TITLES = "Mr|Mrs|Ms|Miss|Dr|Herr|Frau|Monsieur|Madame|Señor|Señora|Господин|Госпожа"
# A name after one or more titles: initials, particles and capitalised parts, the last of which is a part.
NAME_PART = r"(?!(?:The|He|She|It|They|We|You|In|On|At|An|And|But|This|That|Then|When|Der|Die|Das|Er|Sie|Es|Und|Il|Elle|Et|Он|Она|И)" \
            r"(?!\p{L}))\p{Lu}(?:\p{L}|['’](?=\p{Lu}\p{L})){1,40}+(?!\p{L})"
INITIAL = r"\p{Lu}(?:\. ?| )"
PARTICLE = r"(?:v[ao]n(?: de[nrm]?| het)?|de(?: l[ao]s?)?|del|della|di|da|du|dos|ten|ter|af|bin|ibn|al|y) |al-|d['’]"
TITLED = rf"(?<!\p{{L}})(?:(?:{TITLES})\.? ){{1,5}}((?:(?!(?:{TITLES})(?!\p{{L}}))(?:{INITIAL}|{PARTICLE}|{NAME_PART}[ -])){{0,12}}" \
         rf"(?!(?:{TITLES})(?!\p{{L}})){NAME_PART})"
# Words before a number or value that tell what it is; they stay.
PHONE_LABEL = r"(?<!\p{L})(?iu:tel[eé]fono|telephone|telefon|téléphone|phone|mobile|mobil|fax|tel|tél|телефон|тел)[.:]{0,2} ?"
PASSWORD_LABEL = r"(?<![\p{L}\p{N}])(?iu:password|passwd|passphrase|passwort|pwd|mot de passe|contraseña|пароль)"
TOKEN_LABEL = r"(?<![\p{L}\p{N}])(?i:(?:api|access|auth|private|client)[_ -]?(?:key|token|secret)|secret|token)"
PASSPORT_LABEL = r"(?<![\p{L}\p{N}])(?iu:passport|reisepass|passeport|pasaporte|паспорт)" \
                 r"(?iu:[ -]?(?:no|nr|num|number|nummer|numéro|número|номер|№))?[.:#]{0,2} ?"
ASSIGNED = r"(?:[_-][A-Za-z]{1,12}){0,2}[\"']? ?[:=]{1,2}>? ?"
LABEL = rf"{PHONE_LABEL}|{PASSPORT_LABEL}|(?:{PASSWORD_LABEL}|{TOKEN_LABEL}){ASSIGNED}[\"']?"
# Keys that are known by how they begin.
KEY_START = r"A[KS]IA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|AIza|hf_|[spr]k_(?:live|test)_|sk-"
# A date and time is no telephone number.
NO_DATE = r"(?![0-3][0-9][ ./-][01][0-9][ ./-](?:19|20)[0-9]{2}(?![0-9]))(?!(?:19|20)[0-9]{2}[./-][01][0-9][./-][0-3][0-9])"
# Not within a longer number.
NEW_NUMBER = r"(?<![\p{L}\p{N}+])(?<![0-9][ .,/-])"
# Each kind's pattern; at one place in a text the first that matches counts.
KINDS = {
    "mail": r"(?<![\p{L}\p{N}_%+-])(?<![\p{L}\p{N}_%+-]\.)(?=[\p{L}\p{N}._%+-]{1,256}+@)[\p{L}\p{N}_%+-]++(?:\.[\p{L}\p{N}_%+-]++)*+@"
            r"(?:[\p{L}\p{N}-]{1,63}+\.){1,20}\p{L}{2,63}+",
    "secret": r"(?<![\p{L}\p{N}])(?=[a-fA-F]*[0-9])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![\p{L}\p{N}])(?<![0-9]{32})",
    "address": r"(?<![\p{N}.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
               r"(?!\.?\p{N})",
    # Prefixes in use: global, unique local and link-local addresses.
    "address6": r"(?<![\p{L}\p{N}:.])(?=[23fF])(?i:[23][0-9a-f]{3}|f[cd][0-9a-f]{2}|fe80)(?i:(?::[0-9a-f]{1,4}){7}"
                r"|(?::[0-9a-f]{1,4}){0,6}::(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){0,5})?)(?![\p{L}\p{N}:])",
    # With country code; with area code in brackets; in equal groups; with a leading zero.
    "phone": r"(?:(?<![\p{L}\p{N}+])\+[0-9]{1,3}(?:[ ./-]?\(0\))?(?:[ .-]?\(?[0-9]\)?(?=[ .-]))?(?:[ ./-]?\(?[0-9]{2,4}\)?){2,5}"
             rf"|{NEW_NUMBER}(?:[18][ .-]?)?\([2-9][0-9]{{1,2}}\) ?[0-9]{{3}}[ .-]?[0-9]{{2}}[ .-]?[0-9]{{2}}"
             rf"|{NEW_NUMBER}(?:[18][ .-])?[2-9][0-9]{{2}}(?:-[0-9]{{3}}-|\.[0-9]{{3}}\.| [2-9][0-9]{{2}}[ -])[0-9]{{2}}-?[0-9]{{2}}"
             rf"|{NEW_NUMBER}(?=\(?0[0-9]){NO_DATE}(?=\(?0(?:[ ./()-]{{0,2}}[0-9]){{8,13}}(?![ ./-]?[0-9]))"
             r"(?:\(0[1-9][0-9]{0,4}\) ?|0[1-9][0-9]{0,4}[ ./-]|00[1-9][0-9]{0,2}[ ./-])[0-9]{1,9}(?:[ ./-][0-9]{1,6}){0,5})"
             r"(?![\p{L}\p{N}])",
    "social": r"(?<![\p{L}\p{N}-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\p{L}\p{N}-])",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,4})?(?![\p{L}\p{N}])",
    "card": r"(?<![\p{L}\p{N}])(?:[0-9]{4}[ -]){3}[0-9]{4}(?![\p{L}\p{N}])"
            r"|(?<![\p{L}\p{N}])(?<![0-9][.,])[0-9]{13,19}(?![\p{L}\p{N}]|[.,][0-9])"
            r"|(?<![\p{L}\p{N}])3[0-9]{3}[ -][0-9]{6}[ -][0-9]{4,5}(?![\p{L}\p{N}])",
    "token": rf"(?<![\p{{L}}\p{{N}}])(?:{KEY_START})(?=[A-Za-z_-]{{0,255}}[0-9])[A-Za-z0-9_-]{{16,255}}(?![\p{{L}}\p{{N}}])",
}
# Values known only by the label before them.  Bare words count as passwords
# only if assigned; calls and references in program text do not.
LABELLED = [
    rf"{PHONE_LABEL}{NO_DATE}\(?[0-9](?:[ ./()-]{{0,2}}[0-9]){{5,13}}(?![\p{{L}}\p{{N}}])",
    rf"{PASSWORD_LABEL}{ASSIGNED}(?:[\"'][^\"'\n]{{4,128}}(?=[\"'])"
    r"|(?=[^\s\"'()\[\]<>,;]{0,127}[\p{L}\p{N}])(?=[^\s\"'()\[\]<>,;]{0,127}[0-9!#$%&*@^?][^\s])[^\s\"'()\[\]<>,;]{3,127}[^\s\"'()\[\]<>,;.:!?]"
    r"|(?<==|= )\p{L}{6,64}(?![\p{L}\p{N}_.,(\[)=]))",
    rf"{TOKEN_LABEL}{ASSIGNED}[\"']?(?=[A-Za-z_+/=.-]{{0,255}}[0-9])(?=[0-9_+/=.-]{{0,255}}[A-Za-z])[A-Za-z0-9_+/=.-]{{7,255}}[A-Za-z0-9_+/=-](?![(\[])",
    rf"{PASSPORT_LABEL}(?=(?:[A-Z]{{0,4}}[0-9]){{4}})[A-Z0-9]{{6,10}}(?![\p{{L}}\p{{N}}])",
]
ENTITY = "|".join(f"(?:{p})" for p in [*LABELLED, *KINDS.values()])
# Every entity holds one of these; texts without them need no closer look.
HINT = f"[0-9@]|::|{TITLES}|{PASSWORD_LABEL}"
# Letters are exchanged within these groups.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
             "àáâãäåèéêëìíîïòóôõöùúûü"]
TOKEN_ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
KINDS_BY_SYMBOLS = ("phone", "social", "card", "iban", "name")
MAX_ATTEMPTS = 50


def _bare(entity: Column) -> Column:
    """An entity without the label or initials before it."""
    return F.regexp_replace(entity, rf"^(?:{LABEL}|(?:{INITIAL})+(?=\p{{Lu}}[\p{{L}}'’]+$))", "")


def _names(text: Column) -> Column:
    """A pattern of the parts of all titled names in a text, wherever they stand; null without any.

    Initials that the text uses in such a name belong to the part after them.
    """
    names = F.array_join(F.regexp_extract_all(text, F.lit(TITLED), F.lit(1)), " ")
    words = F.array_distinct(F.regexp_extract_all(names, F.lit(r"(?<!\p{L})\p{Lu}(?:\p{L}|['’](?=\p{Lu}))*"), F.lit(0)))
    initials = F.array_join(F.filter(words, lambda w: F.length(w) == 1), "")
    # Longer parts first; capitals are the same name, small letters are another word.
    parts = F.transform(F.filter(words, lambda w: F.length(w) > 1), lambda w: F.concat(
        F.substring(w, 1, 1), F.lit("(?iu:"), F.regexp_replace(F.substring(w, 2, 1 << 20), "['’]", "['’]"), F.lit(")")))
    before = F.when(initials != "", F.concat(F.lit("(?:["), initials, F.lit(r"](?:\. ?| )){0,8}"))).otherwise("")
    return F.when(F.size(parts) > 0, F.concat(F.lit(r"(?<![\p{L}\p{N}])(?=\p{Lu})"), before, F.lit("(?:"), F.array_join(parts, "|"),
                                              F.lit(r")(?![\p{L}\p{N}])")))


def _kind(entity: Column) -> Column:
    out = F.when(entity.rlike(f"^{PHONE_LABEL}"), "phone").when(entity.rlike(f"^(?:{LABEL})"), "token").otherwise("name")
    for name, pattern in reversed(KINDS.items()):
        out = F.when(_bare(entity).rlike(rf"^(?:{pattern})$"), name).otherwise(out)
    return out


def _luhn_sum(digits: Column) -> Column:
    """Sum of a card number's digits, every second one from the right doubled; valid numbers give a multiple of ten."""
    value = lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c >= "5", 9).otherwise(0))
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, b: a + b)


def _iban_rest(account: Column) -> Column:
    """Remainder by 97 of an account number in small letters, its first four characters last; valid ones give 1."""
    moved = F.split(F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4)), "")
    return F.aggregate(moved, F.lit(0), lambda rest, c: F.when(c <= "9", rest * 10 + c.cast("int"))
                       .otherwise(rest * 100 + F.ascii(c) - 87) % 97)


def _is_real(kind: Column, identity: Column) -> Column:
    """Whether a number's check digits are right; entities of other kinds have none."""
    return F.when(kind == "card", _luhn_sum(identity) % 10 == 0).when(kind == "iban", _iban_rest(identity) == 1).otherwise(True)


def _all_groups(address: Column) -> Column:
    """An IPv6 address with all its eight groups and their zeros."""
    left, right = (F.array_remove(F.split(F.substring_index(address, "::", side), ":"), "") for side in (1, -1))
    right = F.when(F.contains(address, F.lit("::")), right).otherwise(F.array().cast("array<string>"))
    zeros = F.array_repeat(F.lit("0"), F.greatest(8 - F.size(left) - F.size(right), F.lit(0)))
    return F.array_join(F.transform(F.concat(left, zeros, right), lambda g: F.lpad(g, 4, "0")), ":")


def _identity(kind: Column, entity: Column) -> Column:
    """What makes two mentions the same entity: letters and digits without case, title or separators.

    In keys and passwords every character counts.
    """
    bare = _bare(entity)
    return F.when(kind == "token", bare).when(kind == "address6", _all_groups(F.lower(bare))) \
        .otherwise(F.lower(F.when(kind.isin(*KINDS_BY_SYMBOLS), F.regexp_replace(bare, r"[^\p{L}\p{N}]", "")).otherwise(bare)))


def _draw(kind: Column, identity: Column, attempt: Column, key: str) -> Column:
    """A surrogate identity: each character exchanged within its alphabet by the keyed digest."""
    digests = F.transform(F.sequence(F.lit(0), F.expr("length(identity) div 32")),
                          lambda k: F.sha2(F.concat_ws("\x1f", F.lit(key), kind, identity, attempt.cast("string"),
                                                       k.cast("string")), 256))
    noise = F.split(F.regexp_replace(F.array_join(digests, ""), "(..)", "$1 "), " ")
    letters = F.zip_with(F.split(identity, ""), F.slice(noise, 1, F.length(identity)),
                         lambda c, n: F.struct(c.alias("c"), F.conv(n, 16, 10).cast("int").alias("n")))

    def exchange(x: Column, k: Column) -> Column:
        def within(alphabets: list[str], other: Column) -> Column:
            for alphabet in alphabets:
                new = F.substring(F.lit(alphabet), x["n"] % len(alphabet) + 1, F.lit(1))
                other = F.when(F.contains(F.lit(alphabet), x["c"]), new).otherwise(other)
            return other

        # Other characters of a password become digits.
        sign = F.when(x["c"].isin(*"_-./+="), x["c"]).otherwise((x["n"] % 10).cast("string"))
        out = F.when(kind == "token", within(TOKEN_ALPHABETS, sign)).otherwise(within(ALPHABETS, x["c"]))
        # Name endings, the top-level domain of a mail address, the zero before
        # an area code and the known beginning of a key stay.
        fixed = ((kind == "name") & (k >= F.greatest(F.length(identity) - 2, F.lit(1)))) | \
            ((kind == "mail") & (k >= F.length(identity) - F.length(F.substring_index(identity, ".", -1)))) | \
            ((kind == "iban") & (k < 2)) | ((kind == "phone") & (k == 0) & (x["c"] == "0")) | \
            ((kind == "token") & (k < F.length(F.regexp_extract(identity, f"^(?:{KEY_START})", 0))))
        return F.when(fixed, x["c"]).otherwise(out)

    drawn = F.array_join(F.transform(letters, exchange), "")
    # Short names and addresses have few neighbours; later attempts make them longer.
    longer = F.translate(F.substring(F.array_join(digests, ""), 1, 6), "0123456789abcdef", "bcdfghjklmnprstv")
    drawn = F.when((attempt > 2) & kind.isin("name", "mail", "token"), F.concat(longer, drawn)).otherwise(drawn)
    octets = F.transform(F.slice(noise, 1, 4), lambda n: F.conv(n, 16, 10))
    groups = F.regexp_replace(F.substring(F.array_join(digests, ""), 1, 28), "(.{4})", ":$1")
    body = F.substring(drawn, F.lit(1), F.length(drawn) - 1)
    country, account = F.substring(drawn, 1, 2), F.substring(drawn, 5, 40)
    checked = F.lpad((98 - _iban_rest(F.concat(country, F.lit("00"), account))).cast("string"), 2, "0")
    return F.when(kind == "address", F.array_join(octets, ".")) \
        .when(kind == "card", F.concat(body, (F.pmod(-_luhn_sum(F.concat(body, F.lit("0"))), F.lit(10))).cast("string"))) \
        .when(kind == "iban", F.concat(country, checked, account)) \
        .when(kind == "address6", F.concat(F.substring(identity, 1, 4), groups)) \
        .when(kind == "secret", F.substring(F.array_join(digests, ""), F.lit(1), F.length(identity))).otherwise(drawn)


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``identity`` and ``surrogate`` of every distinct entity.

    A draw counts only if no other entity has it and it is no real entity
    itself; the rest draw again.  Each round handles what collided before.
    """
    entities = store(entities.select("kind", "identity").distinct(), "entities")
    real = entities.select("kind", F.col("identity").alias("surrogate"))
    done, waiting = None, entities
    for attempt in range(MAX_ATTEMPTS):
        drawn = waiting.withColumn("surrogate", _draw(F.col("kind"), F.col("identity"), F.lit(attempt), key))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("identity").alias("identity")) \
            .join(real, ["kind", "surrogate"], "left_anti")
        if done is not None:
            first = first.join(done, ["kind", "surrogate"], "left_anti")
        first = store(first.select("kind", "identity", "surrogate"), "surrogates")
        done = first if done is None else done.unionByName(first)
        waiting = store(waiting.join(first, ["kind", "identity"], "left_anti"), "collided")
        if waiting.isEmpty():
            return done
    raise RuntimeError(f"entities still share surrogates after {MAX_ATTEMPTS} draws")


def _other_initials(initials: Column, surrogate: Column, key: str) -> Column:
    """Initials shifted along the alphabet by a keyed number of places."""
    out = initials
    for alphabet in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ"):
        places = F.conv(F.substring(F.sha2(F.concat_ws("\x1f", F.lit(key), surrogate), 256), 1, 6), 16, 10).cast("int")
        shifted = F.substring(F.lit(alphabet * 2), places % (len(alphabet) - 1) + 2, F.lit(len(alphabet)))
        out = F.call_function("translate", out, F.lit(alphabet), shifted)
    return out


def _written_like(entity: Column, kind: Column, surrogate: Column, key: str) -> Column:
    """Put a surrogate's letters and digits into an entity's separators and case."""
    bare = _bare(entity)
    start = F.struct(F.lit("").alias("out"), surrogate.alias("left"))

    def step(done: Column, c: Column) -> Column:
        new = F.substring(done["left"], 1, 1)
        cased = F.when(c != F.lower(c), F.upper(new)).otherwise(new)
        return F.when(c.rlike(r"[\p{L}\p{N}]"), F.struct(F.concat(done["out"], cased).alias("out"),
                                                         F.substring(done["left"], 2, 1 << 20).alias("left"))) \
            .otherwise(F.struct(F.concat(done["out"], c).alias("out"), done["left"].alias("left")))

    filled = F.aggregate(F.split(bare, ""), start, step, lambda s: F.concat(s["out"], s["left"]))
    whole = F.when((kind != "token") & (bare == F.upper(bare)), F.upper(surrogate)).otherwise(surrogate)
    before = F.substring(entity, F.lit(1), F.length(entity) - F.length(bare))
    before = F.when(kind == "name", _other_initials(before, surrogate, key)).otherwise(before)
    return F.concat(before, F.when(kind.isin(*KINDS_BY_SYMBOLS), filled).otherwise(whole))


def replace_personal_data(docs: DataFrame, key: str | None = None) -> DataFrame:
    """The rows of ``docs`` as struct ``document`` with their new ``text`` and ``n_entities``.

    ``docs`` needs ``text``; null and empty texts stay.  Every part of a name
    counts as an entity each time it is mentioned.  Who knows ``key`` can
    recompute the surrogates of guessed values, so by default each call draws
    a new one; calls with the same key give equal surrogates.  The rows are
    stored once with the entities found, and texts put together again from the
    pieces between these.
    """
    key = key or secrets.token_hex(32)
    text = F.col("document.text").cast("string")
    rows = docs.select(F.struct("*").alias("document")).withColumn("names", F.when(text.rlike(TITLED), _names(text)))
    # Texts with names have a pattern of their own.
    pattern = F.when(F.col("names").isNull(), F.lit(ENTITY)).otherwise(F.concat(F.lit(ENTITY + "|"), F.col("names")))
    found = F.when(text.rlike(HINT), F.regexp_extract_all(text, pattern, F.lit(0))).otherwise(F.array().cast("array<string>"))
    rows = store(rows.withColumn("found", found).withColumn("row", F.monotonically_increasing_id()), "personal")
    clean = rows.where(F.size("found") == 0).select("document", text.alias("text"), F.lit(0).cast("long").alias("n_entities"))
    hit = rows.where(F.size("found") > 0)
    mentions = hit.select("row", F.posexplode("found").alias("place", "entity")) \
        .withColumn("kind", _kind(F.col("entity"))) \
        .withColumn("identity", _identity(F.col("kind"), F.col("entity"))) \
        .withColumn("kind", F.when(_is_real(F.col("kind"), F.col("identity")), F.col("kind")))
    table = surrogate_table(mentions.where("kind is not null"), key)
    written = F.when(F.col("surrogate").isNull(), F.col("entity")) \
        .otherwise(_written_like(F.col("entity"), F.col("kind"), F.col("surrogate"), key))
    new = mentions.join(table, ["kind", "identity"], "left").withColumn("new", written).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("place", "new"))).alias("new"), F.count("surrogate").alias("n_entities"))
    pieces = F.zip_with(F.split(text, pattern, -1), F.col("new.new"),
                        lambda piece, entity: F.concat(piece, F.coalesce(entity, F.lit(""))))
    return clean.unionByName(hit.join(new, "row").select("document", F.array_join(pieces, "").alias("text"), "n_entities"))


def documents_without_personal_data(spark: SparkSession, source_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(docs, key).select("document.doc_id", "text", "n_entities")
