"""Social media pipelines that turn raw API responses into engagement and advertising reports."""
