CASE WHEN list_contains(@types, discourse_type) THEN discourse_type ELSE 'Other' END
