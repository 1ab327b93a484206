"""Jobs that process hotel search impressions, from raw exports to a ranked list per search."""
