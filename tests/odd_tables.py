"""Random tables sampled from a small set of edge-case values so nulls, ties and duplicates often co-occur.

All names, hosts and malformed responses are synthetic.
"""

import json
import random

from tests.support import timestamp_at

HUB = "PRD_RAW.SHARED.REFERENTIAL_VIDEO"
DATABASES = [
    "PRD_RAW",
    "PRD_RAW",
    "PRD_INT",
    "PRD_INT",
    " PRD_PDT ",
    "\tPRD_RAW",
    "prd_int",
    "DEV",
]
LEAVES = [
    "A",
    "B",
    "AB",
    "ABC",
    "É😀",
    "a/b",
    "REFERENTIAL😀VIDEO",
    "X_SI_STO",
    "TEMP_1",
    "TEMP_2",
]
DOMAINS = [
    "TABLE",
    "TABLE",
    "TABLE",
    "VIEW",
    "MATERIALIZED VIEW",
    "STAGE",
    "INTEGRATION",
]
EDGE_CASE_NAMES = [
    "",
    "PRD",
    "PRD.",
    "PRD_RAW.S.A.X",
    "PRD_RAW.S.A.Y",
    '"prd_raw".S.A',
    "PRD\n.EVENTS.\\",
]
URLS = [
    "https://bi.example",
    "https://bi.example/r/1",
    "https://BI.example/r/2",
    "https://bi.example.test/r/3",
    "copy_of_https://bi.example/r/1",
    "https://bİ.example/r/4",
    "sql://ledger.example/t",
    "sql://ledger.example:1/t",
    "blob://lake",
    "blob://lake/in//",
    "blob://lake/in",
    "blob://lake/in/sales",
    "blob://lake/inbound",
    "",
    "/",
]
OTHER_TYPES = ["bi_report", "sql_table", "storage_path"]
PAGES_WITH_DUPLICATE_KEYS = [
    '{"value":[{"id":"a1"},{"id":"a2","score":1,"score":2}]}',
    '{"value":[{"id":"b1","extra":{"x":1,"x":2}}]}',
]
JSON_INJECTION_PAGE = '{}],"parts":[{"value":[{"id":"e_malformed"}]}'


def generate_tables(seed: int) -> dict[str, list]:
    generator = _RandomDataGenerator(seed)
    catalog = generator.catalog()
    return {
        "access_history": generator.repeated(
            [generator.access_record() for _ in range(700)]
        ),
        "access_statements": generator.repeated(
            [generator.statement(index) for index in range(40)]
        ),
        "object_dependencies": generator.repeated(
            [generator.dependency() for _ in range(70)]
        ),
        "storage_stages": [generator.stage(index) for index in range(16)],
        "edge_extracts": generator.repeated(generator.exports()),
        "catalog_entities": catalog,
        "catalog_changes": generator.repeated(
            [generator.change(index) for index in range(150)]
        ),
        "search_pages": [generator.page(index) for index in range(40)],
        "object_reviews": [
            (
                index,
                generator.logged_name(),
                generator.one(True, False, None),
                generator.time(),
            )
            for index in range(40)
        ],
        "source_hosts": [
            (url, "kind", generator.maybe(timestamp_at(), 0.4)) for url in URLS[::2]
        ],
        "entity_types": [
            ("Process", ["Asset", None]),
            ("Asset", ["Process"]),
            ("bi_report", ["Asset", "DataSet", "Asset"]),
            ("sql_table", ["sql_table"]),
            ("unused", None),
        ],
    }


class _RandomDataGenerator(random.Random):
    def one(self, *options):
        return self.choice(options)

    def maybe(self, value, null_probability=0.12):
        return None if self.random() < null_probability else value

    def some(self, factory, max_length=3):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.randint(0, max_length))]
        )

    def repeated(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def time(self):
        day = self.one(0, 7, 8, 14, 16, 26, 35, 42, 42, 43, 49, 50)
        minute = self.one(0, 0, 30, 60, 61, 1439)
        return timestamp_at(days=day, minutes=minute, microseconds=self.one(0, 0, 1))

    def table(self):
        return self.one("PRD_RAW", "PRD_INT"), self.one("S", "T"), self.choice(LEAVES)

    def logged_name(self):
        table_name = ".".join(self.table())
        return self.one(
            table_name,
            table_name,
            table_name,
            table_name,
            HUB,
            self.choice(EDGE_CASE_NAMES),
        )

    def access_record(self):
        source = self.maybe(self.logged_name())
        target = self.maybe(self.logged_name(), 0.7)
        user = self.one("ann", "ann", "Bob", "", None)
        return f"q{self.randrange(60)}", self.time(), user, source, target, self.time()

    def statement(self, index):
        def make_column_ref():
            return self.maybe(self.one("A", "B")), self.maybe(self.one("x", "y"))

        def make_modified_object():
            return (
                make_column_ref()[0],
                "Table",
                self.some(lambda: (make_column_ref()[1], self.some(make_column_ref))),
            )

        accessed_objects = self.some(lambda: (make_column_ref()[0], "Table", None))
        return (
            f"s{index}",
            self.time(),
            self.maybe("ann"),
            accessed_objects,
            self.some(make_modified_object),
        )

    def end(self):
        return (
            self.choice(DATABASES),
            self.one("S", "T"),
            self.choice(LEAVES),
            self.choice(DOMAINS),
        )

    def dependency(self):
        source, target = self.end(), self.end()
        return (
            *map(self.maybe, (*source[:3], self.randrange(60))),
            source[3],
            *target[:3],
            self.randrange(60),
            target[3],
            self.one("BY_NAME", "BY_ID"),
        )

    def stage(self, index):
        database, schema, name, _ = self.end()
        url = self.maybe(self.choice(URLS[-7:]) + self.one("", "/", "/x"))
        namespace = self.maybe(database), self.maybe(schema)
        return (
            index,
            *namespace,
            name,
            url,
            timestamp_at(),
            self.maybe(timestamp_at(), 0.7),
        )

    def exports(self):
        edges = [
            (
                *map(self.maybe, source[:2]),
                *source[2:],
                *self.end(),
                self.one(None, "NULL", ""),
                "",
            )
            for source in (self.end() for _ in range(14))
        ]
        edges += [
            (*self.table(), "TABLE", *self.table(), "TABLE", None, "BY_ID")
            for _ in range(6)
        ]
        rows = []
        for index in range(16):
            export_metadata = (
                index,
                self.time(),
                self.one("wh.example", "other.example", f"once{index}"),
            )
            rows += [(*export_metadata, *edge) for edge in self.sample(edges, 14)]
            if index % 5 == 0:
                rows.append(
                    (
                        *export_metadata[:2],
                        *(self.maybe(value, 0.4) for value in rows[-1][2:]),
                    )
                )
        return rows

    def table_url(self, type_prefix="tables/"):
        database, schema, name = self.table()
        return f"snowflake://wh.example/databases/{database}/schemas/{schema}/{type_prefix}{name}"

    def key(self):
        return self.one(
            ("snowflake_table", self.table_url()),
            ("snowflake_table", self.table_url()),
            ("snowflake_table", self.table_url().lower()),
            ("snowflake_view", self.table_url("views/")),
            ("snowflake_stage", self.table_url("stages/@")),
            (self.choice(OTHER_TYPES), self.choice(URLS)),
            (self.choice(OTHER_TYPES), self.choice(URLS)),
        )

    def guid(self):
        return f"g{self.randrange(260)}"

    def catalog(self):
        def make_endpoint():
            return self.maybe(self.guid()), *map(self.maybe, self.key()), None, None

        def make_tags():
            return self.maybe(self.some(lambda: self.one("PERSONAL", "personal")), 0.8)

        objects = [
            (*self.key(), self.maybe("n"), None, None, make_tags()) for _ in range(120)
        ]
        processes = [
            (
                self.one("Process", "Process", "SnowflakeStageLoadProcess"),
                f"snowflake_query_from_{self.table_url()}_to_{self.table_url()}",
                None,
                self.some(make_endpoint),
                self.some(make_endpoint),
                None,
            )
            for _ in range(120)
        ]
        return [
            (f"g{index}", *row, self.time())
            for index, row in enumerate(objects + processes)
        ]

    def change(self, index):
        operation = self.one("CREATE", "CREATE", "UPDATE", "DELETE", "create")
        guid = f"g{self.randrange(215, 260)}"
        return (
            index,
            guid,
            operation,
            self.time(),
            *map(self.maybe, self.key()),
            self.maybe("n"),
        )

    def page(self, index):
        def make_search_hit():
            fields = {
                "id": self.maybe(self.guid()),
                "entityType": "t",
                "name": self.maybe('a"\n😀'),
            }
            return self.one(
                fields, fields, {"id": self.guid()}, {}, 7, "text", [fields]
            )

        body = json.dumps(
            {"offset": self.one(0, "?"), "value": self.some(make_search_hit, 12)}
        )
        malformed_body = self.one(
            None, "", body[:-1], body + "x", body + body, f"[{body}]", "<html>"
        )
        keywords = self.one("https://charts.example", "https://charts.example/")
        return index, keywords, self.time(), self.one(body, body, malformed_body)
