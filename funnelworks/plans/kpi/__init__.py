"""The daily KPI report: 24 lead, subscription and payment metrics at five time grains."""
