"""Rating models: fitting, tuning, evaluating and recommending."""
