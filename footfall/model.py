"""Clickstream constants and table schemas."""

EVENT_TYPES = (
    "LOGIN",
    "SEARCH",
    "VIEW_PRODUCT",
    "ADD_CART",
    "REMOVE_CART",
    "PURCHASE",
    "PAYMENT_FAILED",
    "LOGOUT",
)

# Views of this category are counted separately per session, as ``category_views``.
FOCUS_CATEGORY = "Electronics"

USER_TOPIC = "user-events"
PAYMENT_TOPIC = "purchase-events"
METRICS_TOPIC = "metrics-output"
AUDIENCE_TOPIC = "audience-output"

# Fields set by the producer. Events have no id, so these fields form their natural key.
EVENT_FIELDS = (
    "event_type",
    "product",
    "category",
    "city",
    "price",
    "ts",
    "user_id",
    "company",
    "agent_id",
    "agent_type",
)
EVENT_FIELDS_SCHEMA = (
    "event_type string, product string, category string, city string, price double, "
    "ts timestamp, user_id string, company string, agent_id string, agent_type string"
)
# ``seq`` is a unique tiebreaker for equal timestamps; ``arrived_at`` is the broker timestamp.
EVENT_SCHEMA = f"seq bigint, {EVENT_FIELDS_SCHEMA}, arrived_at timestamp"

# A message's position in the broker. Rows with the same position are duplicates.
POSITION_COLUMNS = ("topic", "partition_no", "offset_no")
POSITION_SCHEMA = "topic string, partition_no bigint, offset_no bigint"
MESSAGE_SCHEMA = f"{POSITION_SCHEMA}, arrived_at timestamp, payload string"
REJECT_SCHEMA = f"{MESSAGE_SCHEMA}, reject_reason string"

# User state fields that are reset on logout.
SESSION_COUNTERS = (
    "view_count",
    "category_views",
    "cart_adds",
    "open_cart",
    "max_purchase",
)
USER_STATE_COLUMNS = ("user_id", *SESSION_COUNTERS, "lifetime_purchases", "agent_type")
USER_STATE_SCHEMA = (
    "user_id string, view_count bigint, category_views bigint, cart_adds bigint, "
    "open_cart bigint, max_purchase double, lifetime_purchases bigint, agent_type string"
)

DETECTION_SCHEMA = (
    "seq bigint, user_id string, agent_type string, ts timestamp, audiences string"
)

TABLE_SCHEMAS = {
    "shop_events": EVENT_SCHEMA,
    "user_messages": MESSAGE_SCHEMA,
    "payment_messages": MESSAGE_SCHEMA,
    "result_messages": MESSAGE_SCHEMA,
    "saved_user_state": USER_STATE_SCHEMA,
    "product_catalog": "product string, category string, base_price double",
    "campaign_periods": "period_id bigint, campaign string, start_ts timestamp, end_ts timestamp",
    "campaign_plans": (
        "campaign string, description string, purchase_factor double, session_factor double, "
        "value_factor double, featured_categories array<string>"
    ),
    "shopper_profiles": (
        "agent_type string, min_views int, max_views int, buy_probability double, "
        "add_probability double, min_order double, max_order double, "
        "active_from int, active_to int"
    ),
    "model_replies": (
        "reply_id bigint, answered_at timestamp, prompt string, status string, body string"
    ),
    "audience_rules": (
        "rule_id bigint, audience string, counter string, at_least double, at_most double"
    ),
}
