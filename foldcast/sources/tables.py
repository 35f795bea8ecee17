"""Source table schemas and table lookup by name."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from foldcast.sources.files import HadoopFileSystem

# County-level census measures, in column order.
CENSUS_MEASURES = tuple("""
    pop_population pop_201004 pop_2010_2013 pop_2010 pop_under_5 pop_under_18 pop_65 pop_female
    pop_white pop_africanamerican pop_nativeamerican pop_asian pop_pacificislander pop_tworaces
    pop_latino pop_whitenonhispanic pop_samehouse pop_foreignborn pop_languageother edu_highschool
    edu_bachelors pop_veteran hou_traveltime hou_housingunits hou_homeownership hou_multiunit
    hou_medianvalue hou_households hou_personsperhouse inc_income inc_median inc_poverty lan_area
    lan_poppsm
    """.split())

# Tables with a fixed schema. Others, such as a model's feature table, use their stored schema.
SCHEMAS = {
    "user_accounts": """
        internal_user_id bigint, external_id string, email string,
        prospect_created_at timestamp_ntz, source_created_at timestamp_ntz,
        accepted_terms timestamp_ntz, prospect_source_domain string, who_referred_me string,
        first_hit_utm_medium string, last_hit_utm_medium string,
        addresses array<struct<id: string, city: string, state: string, zip_code: string>>,
        payment_profiles array<struct<updated_at: timestamp_ntz, card_type: string>>,
        no_interests array<struct<tag_id: bigint, slug: string, updated_at: timestamp_ntz>>,
        discounts array<struct<category: string, created_at: timestamp_ntz>>,
        referral_invites array<struct<
            referral_issued_at: timestamp_ntz, sent_at: timestamp_ntz, converted_at: timestamp_ntz>>
    """,
    "subscription_events": """
        internal_user_id bigint, subscription_changed_at timestamp_ntz,
        subscription_status_change_event string, change_type int, loaded_at timestamp_ntz
    """,
    "menu_order_boxes": """
        internal_menu_order_id bigint, internal_user_id bigint, delivery_date date,
        menu_order_placed timestamp_ntz, status string, delivery_schedule_type string,
        delivery_schedule_name string, nth_delivery int, shipping_address_line_1 string,
        shipping_zip_code string, transit_time int, gov decimal(18,2), subscription_plates int,
        dessert_plates int, num_2_portion_main_plates int, num_3_portion_main_plates int,
        num_4_portion_main_plates int, locked_at timestamp_ntz, shipping_address_id string,
        has_overridden_shipping_address boolean, has_overridden_delivery_date boolean,
        recipes array<struct<recipe_id: bigint, price_per_portion: decimal(18,2)>>
    """,
    "tracking_events": """
        user_id bigint, external_user_id string, feed string, client_timestamp timestamp_ntz,
        event_name string, properties string, loaded_at timestamp_ntz
    """,
    "reviews": "user_id string, value int, source string, notes string, created_at timestamp_ntz",
    "credit_events": """
        user_id bigint, event_type string, balance_change decimal(18,2), created_at timestamp_ntz
    """,
    "service_logs": """
        internal_user_id bigint, internal_menu_order_id bigint, reported_issue string,
        logged_at timestamp_ntz
    """,
    "issue_groups": "reported_issue string, issue_feature string",
    "zip_census": ", ".join(
        [
            "zip_code string",
            "fips string",
            *(f"{name} double" for name in CENSUS_MEASURES),
        ]
    ),
    "applicants": """
        applicant_id bigint, application_year int, cohort string, fit_or_predict string,
        is_eligible boolean, outcome string, home_region string, school string, age int,
        first_in_family boolean, is_reapplicant int, notes string
    """,
}


class Tables:
    """Looks up tables by name, so that jobs are independent of where tables are stored."""

    def __init__(
        self,
        spark: SparkSession,
        load_table: Callable[[str], DataFrame],
        list_names: Callable[[], Iterable[str]],
    ):
        self.spark = spark
        self.names = list_names
        self._load = cache(load_table)

    @classmethod
    def of(cls, spark: SparkSession, table_dfs: Mapping[str, DataFrame]) -> Tables:
        """Create an instance from a mapping of table names to DataFrames."""
        return cls(spark, table_dfs.__getitem__, table_dfs.keys)

    @classmethod
    def in_folder(cls, spark: SparkSession, base_path: str) -> Tables:
        """Create an instance backed by `<base_path>/<name>.parquet` files or directories."""

        def load_table(name: str) -> DataFrame:
            reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
            return reader.parquet(f"{base_path}/{name}.parquet")

        def list_names() -> list[str]:
            entries = HadoopFileSystem(spark).entries(base_path, "*.parquet")
            return [entry.name.removesuffix(".parquet") for entry in entries]

        return cls(spark, load_table, list_names)

    @classmethod
    def in_catalog(cls, spark: SparkSession, database: str) -> Tables:
        """Create an instance backed by the tables and views of a catalog database."""

        def list_names() -> list[str]:
            catalog_tables = spark.catalog.listTables(database)
            return [table.name for table in catalog_tables if not table.isTemporary]

        return cls(spark, lambda name: spark.table(f"{database}.{name}"), list_names)

    def replacing(self, overrides: Mapping[str, DataFrame]) -> Tables:
        """Return a copy with some tables overridden, for example with new or corrected data."""
        return Tables(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
            lambda: {*self.names(), *overrides},
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._load(name)
