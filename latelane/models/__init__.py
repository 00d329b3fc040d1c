"""Models fitted to shipment data: predictions, effect estimates, forecasts and facility location."""
