"""Market analysis: company counts by location, economic activity and lifespan."""
