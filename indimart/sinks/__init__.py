"""Writers for the star schema, report tables, views and external databases."""
