"""DataFrame -> DataFrame operators: cleaning, de-duplication, filters,
skill features, reports and extraction from landed pages."""
