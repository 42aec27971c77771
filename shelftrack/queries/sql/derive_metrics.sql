SELECT listing_id, {{derived_metrics}} FROM listings
