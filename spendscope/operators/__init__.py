"""DataFrame -> DataFrame operators: spending, outliers, budgets, advice, forecasts, ledger hygiene, categories and reports."""
