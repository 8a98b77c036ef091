"""Jobs that build audiences, assets and feeds for an advertising platform."""

from loadwright.plans.advertising.audiences import (
    audience_delta_history,
    audience_email_delta,
    audience_list_sync,
    audience_match_upload,
)
from loadwright.plans.advertising.products import ad_feed_items, ad_price_assets

__all__ = [
    "ad_feed_items",
    "ad_price_assets",
    "audience_delta_history",
    "audience_email_delta",
    "audience_list_sync",
    "audience_match_upload",
]
