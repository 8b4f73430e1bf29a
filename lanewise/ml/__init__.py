"""MLlib models: the pollution classifier and its diagnostics, plus speed, CO2 and driving style models."""
