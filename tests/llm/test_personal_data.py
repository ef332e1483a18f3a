"""Account numbers are found whatever stands after them."""

import pytest

from martkit.llm.personal_data import find_personal_data

#: Example numbers from public descriptions of the format.
ACCOUNTS = ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332", "DE89 3704 0044 0532 0130 00",
            "NO93 8601 1117 947", "MT84 MALT 0110 0001 2345 MTLC AST0 01S", "BE68539007547034"]


@pytest.mark.parametrize("account", ACCOUNTS)
@pytest.mark.parametrize("after", ["", " BIC GEBABEBB", " EUR 100", " 12", " GEBABEBB", ", BIC", " BE68 5390 0754 7035"])
def test_account_number_before_other_words(account, after):
    found = [s[1:3] for s in find_personal_data(f"AB13 {account}{after}") if s[0] == "iban"]
    assert found == [(5, 5 + len(account))]


def test_account_number_with_a_wrong_digit_or_length():
    assert not [s for text in ("BE68 5390 0754 7035", "BE68 5390 0754 70341", "BE68 5390 0754") for s in find_personal_data(text)
                if s[0] == "iban"]
