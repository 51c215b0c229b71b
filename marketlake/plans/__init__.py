"""The jobs: master data, bars and candles, news, warehouse, analytics and checks."""
